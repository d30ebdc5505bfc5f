"""Report jobs: the corpus exploration, preprocessing analysis and feature analysis reports as one long
table each (section, fields as JSON), assembled from the profile jobs they summarise.

Each section is a small aggregate of the corpus; the report is their union, ready to be written as one
file or rendered by whatever presents it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickersift.operators import vectors as vx
from tickersift.plans import embeddings, features, profiles
from tickersift.session import cut_lineage


def as_section(name: str, df: DataFrame) -> DataFrame:
    """(section, fields): every row of a section as a JSON object."""
    fields = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return df.select(F.lit(name).alias("section"), fields.alias("fields"))


def assemble(sections: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in sections.items():
        part = as_section(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def corpus_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble({
        "class_distribution": profiles.class_distribution(spark, data_dir),
        "corpus_overview": profiles.corpus_overview(spark, data_dir),
        "length_statistics": profiles.length_statistics(spark, data_dir),
        "length_histogram": profiles.length_histogram(spark, data_dir),
        "length_box_outliers": profiles.length_box_outliers(spark, data_dir),
        "special_pattern_counts": profiles.special_pattern_counts(spark, data_dir),
        "term_weights": profiles.term_weights(spark, data_dir),
    })


def preprocessing_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    # Four sections compare texts before and after cleaning; the corpus is cleaned once for all of them.
    staged = cut_lineage(profiles.staged_corpus(spark, data_dir))
    return assemble({
        "length_change_by_cleaning": profiles.length_change_by_cleaning(spark, data_dir, staged),
        "vocabulary_change": profiles.vocabulary_change(spark, data_dir, staged),
        "special_character_totals": profiles.special_character_totals(spark, data_dir),
        "cleaning_step_impact": profiles.cleaning_step_impact(spark, data_dir),
        "common_terms_before_after": profiles.common_terms_before_after(spark, data_dir, staged=staged),
        "rank_frequency_curve": profiles.rank_frequency_curve(spark, data_dir, staged),
    })


def dense_feature_statistics(vectors: DataFrame, vec: str) -> DataFrame:
    """Per dimension: mean, population std and share of zeros of a dense vector column."""
    long = vectors.select(F.posexplode(vec).alias("idx", "x"))
    return long.groupBy("idx").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"),
                                   F.avg((F.col("x") == 0).cast("double")).alias("zero_share"))


def feature_space_summary(stats: DataFrame, name: str) -> DataFrame:
    """Overall: range of means, range of stds, mean sparsity and dimension of one feature space."""
    return stats.agg(F.lit(name).alias("extractor"), F.min("mean").alias("mean_min"), F.max("mean").alias("mean_max"),
                     F.min("std").alias("std_min"), F.max("std").alias("std_max"),
                     F.avg("zero_share").alias("sparsity"), F.count(F.lit(1)).alias("dim"))


def feature_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    tfidf_stats = features.feature_statistics(spark, data_dir)
    wv = embeddings.mean_word_vectors(spark, data_dir)
    pooled = embeddings.pooled_encoder_states(spark, data_dir)
    wv_stats = dense_feature_statistics(wv, "vector")
    enc_stats = dense_feature_statistics(pooled, "mean_vec")
    summary = (feature_space_summary(tfidf_stats, "tfidf").unionByName(feature_space_summary(wv_stats, "word_vectors"))
               .unionByName(feature_space_summary(enc_stats, "encoder_mean")))
    zero_norm = wv.select(F.count_if(vx.norm("vector") == 0).alias("posts_without_known_word"))
    return assemble({
        "feature_space_summary": summary,
        "tfidf_feature_statistics": tfidf_stats,
        "word_vector_feature_statistics": wv_stats,
        "encoder_feature_statistics": enc_stats,
        "word_vector_coverage": zero_norm,
        "encoder_pca_coordinates": embeddings.pca_coordinates(spark, data_dir),
    })
