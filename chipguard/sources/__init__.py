"""Reading and writing tables: landing log, delivered CSV lines, fact store."""
