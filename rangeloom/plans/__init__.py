"""Multi-step jobs: verified incremental loads, request planning and serving."""
