"""Complete jobs: an archive folder in, one result DataFrame out."""
