"""cardlens: payment-acceptance and fraud-review analytics as Spark DataFrame jobs.

Two independent fact tables are served: card payment attempts (authorization,
decline, retry-recovery and scenario reporting) and labelled card transactions
(feature building, rule and model scoring, fixed-capacity review queues and
ranking metrics). The two are never joined.
"""

__version__ = "0.1.0"
