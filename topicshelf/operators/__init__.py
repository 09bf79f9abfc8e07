"""DataFrame transformations and the small models they fit."""
