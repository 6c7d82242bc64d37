"""Column expressions shared by the operators, using only built-in Spark functions.

Scalar logic in this package is mostly written as Spark SQL expression strings. Each expression
then takes one JVM call instead of one per operator, which saves seconds on wide plans.
"""
