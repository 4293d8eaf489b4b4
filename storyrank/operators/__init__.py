"""DataFrame-to-DataFrame steps of the headline and post jobs."""
