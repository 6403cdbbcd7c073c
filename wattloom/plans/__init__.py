"""DataFrame transformations for readings, weather, buildings and requests. None writes output."""
