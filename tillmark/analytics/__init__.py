"""Business logic, implemented as DataFrame transformations that do not write tables.

The transformations share these inputs:

* ``raw``: ingested order versions, as stored in the raw transactions table;
* ``orders``: the output of ``cleaning.clean_orders``, as stored in the staging table;
* ``marketing``: campaign rows with a parsed ``date``, from ``cleaning.parse_marketing_dates``;
* ``report``: the output of ``roi.daily_report``, as stored in the gold table.
"""
