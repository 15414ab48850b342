"""slidekit: supervised learning on grouped, spatially indexed feature tables with PySpark.

The unit of data is an observation (a pixel of an imaged tissue slide) with a feature vector (its
mass spectrum), a raster position and annotations.  Slides are the groups.  Every operator is a
DataFrame-to-DataFrame function or an Estimator/Model pair, so the work runs on the executors and
only model-sized values reach the Spark driver.

Sub-packages:

- ``sources``: declared table schemas, readers (Parquet, Arrow IPC), ingestion and sinks.
- ``functions``: column expressions (array predicates, target transforms, special functions).
- ``operators``: cleaning, scaling, splitting, aggregates, metrics, reduction, spatial operators.
- ``models``: linear, multilayer perceptron, boosted-tree and convolutional regressors/classifiers.
- ``plans``: end-to-end jobs that read the tables of a folder and return a DataFrame.
- ``streaming``: Structured Streaming jobs over arriving spectra.
"""

__version__ = "0.1.0"
