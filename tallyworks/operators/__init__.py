"""DataFrame-to-DataFrame transformations. Operators never read from sources or write to sinks."""
