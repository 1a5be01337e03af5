"""Spatial analysis of collisions: grids, neighbourhoods, clusters and zones."""
