"""Expressions for parsing and cleaning raw text. All run in the JVM, and none raises on invalid input.

Each function takes and returns Spark SQL expressions for use in `selectExpr`, `where` or `expr`:

    staged.selectExpr(f"{to_money(extract_price('price'))} AS price")

A SQL string reaches the JVM in one Py4J call, whereas the equivalent `Column` tree takes hundreds. Streaming
jobs rebuild their plans for every micro-batch, so those calls would be a large part of their latency.
"""
