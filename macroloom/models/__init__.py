"""Statistical models of the monthly data.

Per-series and per-panel models are each fitted within a single task, and Spark runs many of them in
parallel. Models pooled across all panels are fitted from Spark aggregates.
"""
