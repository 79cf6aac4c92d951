"""Update the emission facts from the revision feed and from new releases."""
