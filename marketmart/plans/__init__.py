"""Queries and jobs: each reads the layer tables under a root folder."""
