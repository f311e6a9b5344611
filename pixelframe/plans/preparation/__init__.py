"""Jobs that build and profile image and feature tables from source files and rows."""
