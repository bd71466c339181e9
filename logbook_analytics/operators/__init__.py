"""DataFrame-to-DataFrame operators over the observation table and the feed."""
