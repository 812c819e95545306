"""cinespark: Spark jobs for a film catalog and ratings service.

Raw exports (metadata with nested Python-literal cells, credits, keywords,
links and ratings) become typed tables, a wide feature table, a TF-IDF index
and recommendation answers for whole tables of requests. Every job is a
DataFrame plan made of Spark built-ins, so Catalyst can prune, push down and
pick join strategies.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
