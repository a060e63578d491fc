"""Column expressions: text cleaning and tokens, URL parameters, dates, labels.

Every function returns a native Spark Column, so it runs inside the JVM and
inside whole-stage code generation wherever Spark can.
"""
