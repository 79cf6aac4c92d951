SELECT iso_code, ano, populacao FROM $stream_demography
