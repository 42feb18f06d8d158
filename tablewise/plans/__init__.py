"""End-to-end analyses: each module holds DataFrame-level analyses and jobs over a data folder.

- ``registry``: the clinical-trial registry table and the penalty tracker.
- ``exports``: raw registry export lines, zip archives and the quoted penalty tracker.
- ``food``: the food-stall sales log.
- ``store``: the office-supply order log.
"""
