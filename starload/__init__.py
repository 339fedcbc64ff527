"""starload: a PySpark ELT library that turns raw video-player events into a star schema.

The library reads operational player events, staged CSV files, delivered JSON record files,
database change logs, stream record batches and extractor log batches; washes video starts into
time, platform, site and video; keeps surrogate-keyed dimensions and a fact table; and turns
extractor logs into alert records. Every job is a DataFrame plan, so the same code runs on a
laptop and on a large cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
