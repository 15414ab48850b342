"""Declared schemas of the imaging tables.  Readers pass these to ``spark.read.schema`` so no
schema is ever inferred from the files."""

from pyspark.sql import types as T

SLIDES = T.StructType([
    T.StructField("slide_id", T.StringType()),
    T.StructField("patient_code", T.StringType()),
    T.StructField("block", T.StringType()),
    T.StructField("tissue_site", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("acquired_at", T.TimestampType()),
    T.StructField("raster_step_um", T.IntegerType()),
    T.StructField("matrix", T.StringType()),
    T.StructField("qc_status", T.StringType()),
    T.StructField("exclusion_reason", T.StringType()),
    T.StructField("note", T.StringType()),
])

SLIDE_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("slide_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("listed_at", T.TimestampType()),
])

PIXELS = T.StructType([
    T.StructField("pixel_id", T.LongType()),
    T.StructField("slide_id", T.StringType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("density_cd8", T.DoubleType()),
    T.StructField("density_defects", T.DoubleType()),
    T.StructField("density_lesion", T.DoubleType()),
    T.StructField("defects", T.BooleanType()),
    T.StructField("lesion", T.BooleanType()),
    T.StructField("density_microdissection_1", T.DoubleType()),
    T.StructField("density_microdissection_2", T.DoubleType()),
    T.StructField("annot_version", T.IntegerType()),
    T.StructField("annotated_at", T.TimestampType()),
])

SPECTRA = T.StructType([
    T.StructField("pixel_id", T.LongType()),
    T.StructField("slide_id", T.StringType()),
    T.StructField("acq_ts", T.TimestampType()),
    T.StructField("load_ts", T.TimestampType()),
    T.StructField("intensities", T.ArrayType(T.FloatType())),
])

LATENT_FEATURES = T.StructType([
    T.StructField("pixel_id", T.LongType()),
    T.StructField("latent", T.ArrayType(T.FloatType())),
])

PEAK_AXIS = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("peak_name", T.StringType()),
    T.StructField("mz", T.DoubleType()),
])

CONTAMINANT_MASSES = T.StructType([
    T.StructField("mz", T.DoubleType()),
    T.StructField("origin", T.StringType()),
])

TABLES = {
    "slides": SLIDES,
    "slide_files": SLIDE_FILES,
    "pixels": PIXELS,
    "spectra": SPECTRA,
    "latent_features": LATENT_FEATURES,
    "peak_axis": PEAK_AXIS,
    "contaminant_masses": CONTAMINANT_MASSES,
}
