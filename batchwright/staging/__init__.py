"""Clean, cast and validate the raw extract before merging."""
