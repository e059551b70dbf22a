"""Readers that load files, feeds and tables as raw records tagged with their arrival order."""
