"""DataFrame-to-DataFrame transformations with no dependency on stored tables or the current time."""
