"""Historical analytics reports, implemented as DataFrame transformations."""
