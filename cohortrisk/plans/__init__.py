"""The study's pipeline steps, implemented as DataFrame transformations."""
