"""halyard: text annotation, regression and evolutionary search as Spark jobs.

The package is organised by layer:

* ``sources``   - table readers with declared schemas, model storage.
* ``functions`` - ``Column -> Column`` building blocks (patterns, draws, arrays).
* ``operators`` - ``DataFrame -> DataFrame`` operators for each workload.
* ``plans``     - whole queries and jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - the Structured Streaming sentiment job.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
