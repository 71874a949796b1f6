"""Ready-to-run jobs: each reads the tables of one folder and returns a DataFrame.

Every job has the signature ``job(spark, base_dir)`` and runs over the whole of
the tables it reads.  Jobs that take parameters in the library use the defaults
below; the defaults are stated here so a reader can reproduce any result.
Jobs that must write (staging, export, the result store) write below the shared
work folder of the session (see :mod:`trajframe.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajframe.functions import finite_or_null
from trajframe.operators import moments, motion, neighbours, pairs, quality, selection, series, spectra
from trajframe.operators.selection import Selection
from trajframe.plans import requests, store
from trajframe.plans.requests import Request
from trajframe.session import materialize, new_work_dir, temporary_tables
from trajframe.sources import curation, export, staging, text
from trajframe.sources.tables import read_atoms, read_table

# Default parameters of the jobs.
FRAME_FIRST = 0
FRAME_LAST = 5000
FRAME_SKIP = (10, 20, 20, None, 999999)
LOWER = (1.0, 1.0, 1.0)
UPPER = (6.0, 6.0, 6.0)
ATOM_TYPES = (1, 8, 8, None)
ATOM_IDS = (1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377, 610, 987, 2, None)
ROG_AXIS = "y"


def largest_run(atoms: DataFrame) -> int:
    """The run holding the most atom rows (smallest run_id on ties): the default run of one-run jobs."""
    row = atoms.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "run_id").first()
    if row is None:
        raise ValueError("the atom table is empty")
    return int(row["run_id"])


def standard_selection(run_id: int | None = None, region: str = "corners") -> Selection:
    return Selection(run_id=run_id, first=FRAME_FIRST, last=FRAME_LAST, skip=FRAME_SKIP,
                     lower=LOWER, upper=UPPER, region=region)


# ---------------------------------------------------------------- selections

def select_frames_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.select_frames(read_atoms(spark, base_dir), None, FRAME_FIRST, FRAME_LAST, FRAME_SKIP)


def exclude_corners_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.exclude_corners(read_atoms(spark, base_dir), LOWER, UPPER)


def select_box_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.select_box(read_atoms(spark, base_dir), LOWER, UPPER)


def select_atom_types_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.select_atom_types(read_atoms(spark, base_dir), ATOM_TYPES)


def select_atom_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.select_atom_ids(read_atoms(spark, base_dir), ATOM_IDS)


def select_atoms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sel = Selection(first=FRAME_FIRST, last=FRAME_LAST, skip=FRAME_SKIP, lower=LOWER, upper=UPPER,
                    region="corners", atom_types=ATOM_TYPES)
    return selection.select_atoms(read_atoms(spark, base_dir), sel)


def frame_positions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    atoms = read_atoms(spark, base_dir)
    return selection.frame_positions(atoms, largest_run(atoms))


# ---------------------------------------------------------------- moments

def som_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return moments.som(read_atoms(spark, base_dir))


def com_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return moments.com(read_atoms(spark, base_dir))


def moi_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return moments.moi(read_atoms(spark, base_dir))


def dm_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return moments.dm(read_atoms(spark, base_dir))


def rog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return moments.rog(read_atoms(spark, base_dir), ROG_AXIS)


def frame_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return moments.frame_summary(read_atoms(spark, base_dir))


def moment_of_inertia_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return moments.moment_of_inertia(read_atoms(spark, base_dir))


def radius_of_gyration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return moments.radius_of_gyration(read_atoms(spark, base_dir))


def gyration_run_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return moments.gyration_run_stats(read_atoms(spark, base_dir))


def net_charge_per_frame_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return moments.net_charge_per_frame(read_atoms(spark, base_dir))


def som_by_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return moments.som_by_type(read_atoms(spark, base_dir))


def frame_extent_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return moments.frame_extent(read_atoms(spark, base_dir))


def region_com_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centre of mass of the default box region over the default frame range of the largest run."""
    atoms = read_atoms(spark, base_dir)
    sel = standard_selection(largest_run(atoms), region="box")
    return region_com_series(atoms, sel)


def region_com_series(atoms: DataFrame, sel: Selection) -> DataFrame:
    """The basic analysis request: centre of mass and atom count of a region, per frame."""
    picked = selection.select_atoms(atoms, sel)
    counts = picked.groupBy("run_id", "frame_no").agg(F.count(F.lit(1)).alias("n_atoms"),
                                                       F.sum("mass").alias("_m"),
                                                       *[F.sum(F.col("mass") * F.col(a)).alias(f"m{a}") for a in "xyz"])
    return counts.select("run_id", "frame_no", "n_atoms",
                         *[finite_or_null(F.try_divide(F.col(f"m{a}"), F.col("_m"))).alias(f"com_{a}") for a in "xyz"])


# ---------------------------------------------------------------- pairs

SDH_BINS = 5
EQUAL_BINS = 6
BIN_WIDTH = 1.0
TYPE_A = 8
TYPE_B = 1


def pair_distances_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ordered pair of the largest run, from its first frame to its last."""
    atoms = read_atoms(spark, base_dir)
    run_id = largest_run(atoms)
    first, last = atoms.where(F.col("run_id") == run_id).agg(F.min("frame_no"), F.max("frame_no")).first()
    return pairs.pair_distances(atoms, run_id=run_id, first=first, last=last)


def rdf_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Radial distribution function between the default atom types in every frame."""
    return pairs.rdf(read_atoms(spark, base_dir), TYPE_A, TYPE_B, BIN_WIDTH)


def com_drift_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift velocity of every run's centre of mass."""
    return series.com_drift_rate(read_atoms(spark, base_dir), read_table(spark, base_dir, "sim_runs"))


def msd_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean squared displacement of every run for every lag between its frames."""
    return motion.msd(read_atoms(spark, base_dir), read_table(spark, base_dir, "sim_runs"))


def rmsd_to_first_frame_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departure of every frame from the first one of its run."""
    return motion.rmsd_to_first_frame(read_atoms(spark, base_dir))


def export_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export all per-frame series of all runs as text folders."""
    return export.export_series(read_atoms(spark, base_dir), new_work_dir(spark, "series-text"))


def max_pair_distance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs.max_pair_distance(read_atoms(spark, base_dir))


def sdh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs.sdh(read_atoms(spark, base_dir), SDH_BINS)


def sdh_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs.sdh_text(read_atoms(spark, base_dir), SDH_BINS)


def sdh_equal_width_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs.sdh_equal_width(read_atoms(spark, base_dir), EQUAL_BINS)


def sdh_fixed_width_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs.sdh_fixed_width(read_atoms(spark, base_dir), BIN_WIDTH)


def type_pair_sdh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs.type_pair_sdh(read_atoms(spark, base_dir), TYPE_A, TYPE_B, BIN_WIDTH)


def sdh_run_total_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs.sdh_run_total(read_atoms(spark, base_dir), BIN_WIDTH)


def approx_pair_distance_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs.approx_pair_distance_quantiles(read_atoms(spark, base_dir))


def approx_sdh_fixed_width_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs.approx_sdh_fixed_width(read_atoms(spark, base_dir), BIN_WIDTH)


# ---------------------------------------------------------------- atoms near each other

CLUSTER_DISTANCE = 2.0
N_NEIGHBOURS = 6
CONTACT_DISTANCE = 2.5
CONTACT_GAP = 1


def atom_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of atoms in every frame."""
    return neighbours.atom_clusters(read_atoms(spark, base_dir), CLUSTER_DISTANCE)


def nearest_atoms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest neighbours of every atom in every frame."""
    return neighbours.nearest_atoms(read_atoms(spark, base_dir), N_NEIGHBOURS)


def contact_lifetimes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All contacts between two atoms of a run; one missing frame doesn't end a contact."""
    return neighbours.contact_lifetimes(read_atoms(spark, base_dir), read_table(spark, base_dir, "sim_runs"), CONTACT_DISTANCE, CONTACT_GAP)


# ---------------------------------------------------------------- spectra

SCATTERING_LENGTH = 20.0
SCATTERING_ORDER = 3
ELECTRONS = {1: 1.0, 6: 6.0, 7: 7.0, 8: 8.0, 15: 15.0, 16: 16.0}
"""Weight of each atom type for X-rays: atoms scatter them by their number of electrons."""


def structure_factor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scattering intensity of every run by wave vector, for X-rays."""
    return spectra.structure_factor(read_atoms(spark, base_dir), SCATTERING_LENGTH, SCATTERING_ORDER, ELECTRONS)


def dipole_autocorrelation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How fast every run's dipole moment forgets its direction."""
    return spectra.dipole_autocorrelation(read_atoms(spark, base_dir), read_table(spark, base_dir, "sim_runs"))


# ---------------------------------------------------------------- raw text, staging, export

def _lines_and_chunks(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "trajectory_lines"), read_table(spark, base_dir, "trajectory_chunks")


def ingest_trajectory_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the raw files, write the staged atoms (clustered by run and frame) and a quarantine.

    Returns the staged rows read back.
    """
    lines, chunks = _lines_and_chunks(spark, base_dir)
    out = new_work_dir(spark, "ingest")
    with temporary_tables(spark):
        parsed = materialize(text.parse_atom_lines(lines, chunks), "parsed-lines")
        text.rejected(parsed).write.parquet(f"{out}/quarantine")
        staging.write_clustered(text.loaded(parsed), f"{out}/staged")
    return spark.read.parquet(f"{out}/staged")


def validate_trajectory_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, chunks = _lines_and_chunks(spark, base_dir)
    return text.rejected_atom_lines(lines, chunks)


def read_selection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default frame range, skips and corners region read straight from the raw files."""
    lines, chunks = _lines_and_chunks(spark, base_dir)
    return text.read_selection(lines, chunks, standard_selection(region="corners"))


def ingest_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, chunks = _lines_and_chunks(spark, base_dir)
    return text.ingest_report(lines, chunks)


def rewritten_frames_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, chunks = _lines_and_chunks(spark, base_dir)
    return text.rewritten_frames_check(lines, chunks)


def chunk_order_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.chunk_order_check(read_table(spark, base_dir, "trajectory_chunks"))


def stage_trajectory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write frame_atoms as a staged table clustered by run and frame; return it read back."""
    return staging.stage_trajectory(read_atoms(spark, base_dir), new_work_dir(spark, "staged"))


def dedupe_atoms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the deduplicated atom table and return it read back."""
    return staging.write_deduplicated(read_atoms(spark, base_dir), new_work_dir(spark, "deduplicated"))


def merge_text_into_staged_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seed a staged table with frame_atoms, merge the parsed text into it twice, return it.

    The second merge appends nothing; malformed lines go to a quarantine beside it.
    """
    lines, chunks = _lines_and_chunks(spark, base_dir)
    table = new_work_dir(spark, "merged")
    atoms = read_atoms(spark, base_dir)
    with temporary_tables(spark):
        parsed = materialize(text.parse_atom_lines(lines, chunks), "parsed-lines")
        text.rejected(parsed).write.parquet(f"{table}-quarantine")
        for _ in range(2):
            staging.merge_text_into_staged(atoms, text.loaded(parsed), table)
    return staging.read_merged(spark, table)


def curate_trajectories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean atom table from the staged records and the raw files; dropped frames and lines go beside it."""
    lines, chunks = _lines_and_chunks(spark, base_dir)
    return curation.curate_trajectories(read_atoms(spark, base_dir), lines, chunks, new_work_dir(spark, "curated"))


def export_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the centre-of-mass series of the largest run as a text folder."""
    atoms = read_atoms(spark, base_dir)
    return export.export_text(atoms, largest_run(atoms), new_work_dir(spark, "com-text"))


# ---------------------------------------------------------------- checks and series

def frame_gap_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.frame_gap_check(read_atoms(spark, base_dir))


def frame_atom_count_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.frame_atom_count_check(read_atoms(spark, base_dir))


def repeated_frame_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.repeated_frame_check(read_atoms(spark, base_dir))


def nonfinite_coordinate_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.nonfinite_coordinate_check(read_atoms(spark, base_dir))


def run_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.run_overview(read_table(spark, base_dir, "sim_runs"), read_atoms(spark, base_dir))


def frame_time_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.frame_time_series(read_atoms(spark, base_dir), read_table(spark, base_dir, "sim_runs"))


def com_displacement_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.com_displacement_series(read_atoms(spark, base_dir))


# ---------------------------------------------------------------- result store and request log

def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "query_requests")


def default_request(run_id: int, first: int = FRAME_FIRST, last: int = FRAME_LAST, skip=FRAME_SKIP) -> Request:
    """The default analysis request: centre of mass of the default corners region."""
    return Request(run_id=run_id, query="com", first=first, last=last, skip=skip, lower=LOWER, upper=UPPER,
                   region="corners")


def run_query_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer the default request on the largest run twice over a new store.

    The first call covers half the frame range; the second call covers the whole
    range, reusing the stored half and computing the rest.
    """
    atoms = read_atoms(spark, base_dir)
    run = largest_run(atoms)
    root = new_work_dir(spark, "result-store")
    store.run_query(atoms, default_request(run, FRAME_FIRST, FRAME_LAST // 2), root)
    return store.run_query(atoms, default_request(run), root)


def missing_frames_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the default request over frames 0-2500 of the largest run, then list what 0-5000 still needs."""
    atoms = read_atoms(spark, base_dir)
    run = largest_run(atoms)
    root = new_work_dir(spark, "result-store")
    store.run_query(atoms, default_request(run, FRAME_FIRST, FRAME_LAST // 2, (5, 10)), root)
    return store.missing_frames(atoms, default_request(run, FRAME_FIRST, FRAME_LAST, (30, 30, 999999)), root)


def request_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.request_validation(_requests(spark, base_dir), read_atoms(spark, base_dir))


def request_selection_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.request_selection_counts(_requests(spark, base_dir), read_atoms(spark, base_dir))


def run_request_batch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serve the whole request log through a new shared store; rejections go beside it."""
    root = new_work_dir(spark, "request-service")
    return store.serve_requests(_requests(spark, base_dir), read_atoms(spark, base_dir), f"{root}/store",
                                f"{root}/rejected")


def request_reuse_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return store.request_reuse_report(_requests(spark, base_dir), read_atoms(spark, base_dir))
