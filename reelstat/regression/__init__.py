"""Linear models fitted from sufficient statistics that Spark aggregates in a single pass.

MLlib's linear regression cannot drop collinear terms, and it rescans the table for every model.
Here, one aggregation (``moments``) is reused across any number of formulas and folds. The
highest-cardinality categorical variable is eliminated on the executors (``reduction``), only the
small reduced system is collected to the driver, and that variable's effects remain in a DataFrame.
Scoring uses a join and a column expression.
"""
