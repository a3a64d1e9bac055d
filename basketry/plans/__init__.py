"""Ready-to-run jobs: read the shop tables from a folder, run, write."""
