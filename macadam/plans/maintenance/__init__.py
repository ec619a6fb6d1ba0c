"""Jobs that apply map edits to stored tables."""
