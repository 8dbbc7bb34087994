"""DataFrame transformations, from feed pages and messages to word counts and features."""
