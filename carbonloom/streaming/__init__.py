"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job takes streaming DataFrames and a store, and returns a DataStreamWriter so that the caller
can choose the trigger: `batches.run_available_now` processes the available files and stops, while
`writer.trigger(processingTime="1 minute").start()` runs indefinitely. Each store serves one stream
and holds its checkpoint. Results are independent of micro-batch boundaries and restarts.
"""
