"""I/O for landing directories, workbooks, the store, the raw archive and reports."""

from pyspark import cloudpickle

from crosstally.sources import blobs, xlsx_reader, xlsx_writer

# These modules contain all executor-side Python. Pickle them by value so executors don't need the package installed.
for _module in (blobs, xlsx_reader, xlsx_writer):
    cloudpickle.register_pickle_by_value(_module)
