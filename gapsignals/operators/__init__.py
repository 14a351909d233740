"""DataFrame transformations.

Parameter names indicate the expected input:

* ``bronze``: stored bars, possibly with multiple versions distinguished by ``load_time``;
* ``bars``: one row per symbol and ``bar_time`` (see ``bars.get_latest_bars``);
* ``ticks``: raw trades, including duplicates and invalid rows;
* ``days``: one row per symbol and New York date (see ``daily.compute_daily_summary``);
* ``gold``: one row per opening gap (see ``gold.compute_opening_gaps``).
"""
