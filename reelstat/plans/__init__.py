"""Film analyses, implemented as DataFrame transformations."""
