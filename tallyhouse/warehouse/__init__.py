"""Load source files through staging into a star schema and its data marts."""
