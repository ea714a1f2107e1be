"""Reading and writing: stored tables, topic folders and result tables."""
