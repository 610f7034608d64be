"""touchline: a Spark-native cleaning and analytics engine for football league data.

The library turns recurring CSV-style snapshots of teams, players, matches,
appearance stats and transfers into merged, audited and cleaned tables, and
answers analytic questions over them.  Every job is a DataFrame plan: nothing
is collected to the driver and all heavy work runs on executors.
"""

__all__ = ["session", "schemas"]
