"""The fuel-price models: staging, marts, checks, analyses, polls and
maintenance jobs, each a DataFrame-to-DataFrame function."""
