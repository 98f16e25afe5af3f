"""DataFrame transformations used by the load jobs. None of them writes a warehouse table."""
