"""DataFrame transformations. Creating named tables and views is left to ``docketry.plans``."""
