"""List, copy and read export files."""
