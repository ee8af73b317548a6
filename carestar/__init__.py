"""Hospital admission analytics on Spark.

Turns a flat export of hospital stays into a star schema with repeatable
keys, audits and repairs the data, and reports on demographics, emergencies,
length of stay, billing, payers and doctors. Every step is a DataFrame
function, so Catalyst plans it and it scales with the cluster.
"""
