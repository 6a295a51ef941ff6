"""File-to-file jobs that read input paths, apply the library's transformations and write results."""
