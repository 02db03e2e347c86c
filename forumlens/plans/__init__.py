"""Multi-step jobs: stored reports, the nightly run and the tag classifier."""
