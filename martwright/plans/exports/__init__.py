"""Export drills: end-to-end runs of the real export on scratch storage with archived source data.

Run them to validate a new cluster, file system or release before using it with production storage.
Each drill exercises one scenario the export must handle and reports the resulting storage state.
"""
