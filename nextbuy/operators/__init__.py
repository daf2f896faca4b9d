"""DataFrame-to-DataFrame transformations. Reading and writing are handled by the jobs."""
