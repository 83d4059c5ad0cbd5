"""feedforge: land dirty retail feeds (CSV, XML, JSON) and clean them into a typed star schema.

The library is a set of DataFrame -> DataFrame and Column -> Column functions.
Bronze keeps every delivered value as text; silver holds the typed
``dim_customers``, ``dim_products`` and ``fact_transactions`` tables.
"""

__version__ = "0.1.0"
