"""Find unusual payments with Apache Spark and rank them for anti-money-laundering analysts."""

__version__ = "0.2.0"
