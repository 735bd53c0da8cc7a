"""Analyses of scanned Git history: refs, the commit graph and raw Git objects."""
