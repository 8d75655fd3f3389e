"""Table maintenance jobs: bulk loads, updates, cleanups and snapshots.

Every rewrite is a single atomic commit, so an interrupted rewrite leaves the table unchanged.
"""
