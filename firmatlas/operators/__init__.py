"""DataFrame-to-DataFrame transformations. They are independent of storage paths and publish no output.

Most are lazy. Those that reuse a result or need its size materialize it in the shared scratch directory.
"""
