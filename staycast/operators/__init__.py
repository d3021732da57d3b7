"""DataFrame-to-DataFrame transformations. They take no file paths and expect local wall-clock timestamps."""
