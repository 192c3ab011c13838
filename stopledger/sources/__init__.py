"""Data sources: raw tables, file directories, the paginated feed and the website."""
