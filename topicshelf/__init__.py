"""Find, describe and browse the topics of a large collection of papers with Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``plans`` the batch jobs built from them, ``streaming`` the streaming jobs and
``queries`` predefined analyses over a folder of the standard tables.
"""

__version__ = "0.1.0"
