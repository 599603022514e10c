"""DataFrame transformations with no file I/O. Most accept ``by`` to operate per group."""
