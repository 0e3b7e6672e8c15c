"""DataFrame transformations. Each processes all channels in one job and does not write to any table."""
