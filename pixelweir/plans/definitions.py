"""SQL expressions and subqueries shared by the plans' reference queries."""

_INTEGER = r"[ \t\r]*[+-]?[0-9]+[ \t\r]*"
_NUMBER = r"[ \t\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r]*"
_PREDICTION = (
    r"^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{6})?)"
    r" Label: (\d\d?), Prediction: (\d\d?)\r?\z"
)


def all_integers(line: str) -> str:
    return f"regexp_full_match({line}, '{_INTEGER}(,{_INTEGER})*')"


def all_numbers(line: str) -> str:
    return f"regexp_full_match({line}, '{_NUMBER}(,{_NUMBER})*')"


def parse_values(line: str) -> str:
    return rf"TRY_CAST(string_split(regexp_replace({line}, '[ \t\r]', '', 'g'), ',') AS DOUBLE[])"


def is_valid_vector(vector: str, width: int | str, max_value: int) -> str:
    return (
        f"(len({vector}) = {width} AND list_count({vector}) = {width} "
        f"AND list_min({vector}) >= 0 AND list_max({vector}) <= {max_value})"
    )


def pixel_check(image: str) -> str:
    return f"list_sum(list_transform({image}, lambda v, i: v * i))::BIGINT"


def decode_one_hot(vector: str) -> str:
    return f"(coalesce(list_position({vector}, 1), 1) - 1)::INTEGER"


def with_ordinal(relation: str, group: str = "PARTITION BY split") -> str:
    return f"""(
        SELECT *, row_number() OVER ({group} ORDER BY example_id) - 1 AS ordinal,
               count(*) OVER ({group}) AS total
        FROM {relation})"""


def valid_pairs(csv_lines: str) -> str:
    return f"""(
        WITH lines AS (
            SELECT *, {parse_values("line")} AS v,
                   sum(CASE folder WHEN 'images' THEN 1 ELSE -1 END)
                       OVER (PARTITION BY split, shard_id) = 0 AS even
            FROM {csv_lines} WHERE folder IN ('images', 'fineLabels'))
        SELECT split, shard_id, line_no, i.even, i.v AS image, {decode_one_hot("l.v")} AS label
        FROM lines i JOIN lines l USING (split, shard_id, line_no)
        WHERE i.folder = 'images' AND {all_integers("i.line")} AND {is_valid_vector("i.v", 3072, 255)}
          AND l.folder = 'fineLabels' AND {all_numbers("l.line")} AND {is_valid_vector("l.v", 100, 1)})"""


VALID_IMAGES = f"(SELECT * FROM examples WHERE {is_valid_vector('image', 3072, 255)})"

VALID_EXAMPLES = f"""(
    SELECT * FROM {VALID_IMAGES}
    WHERE fine_label BETWEEN 0 AND 99 AND coarse_label BETWEEN 0 AND 19)"""

RANKED_EXAMPLES = with_ordinal(VALID_EXAMPLES)

RANKED_TRAINING_EXAMPLES = f"(SELECT * FROM {RANKED_EXAMPLES} WHERE split = 'train')"

IMAGE_LINES = f"""(
    SELECT *, CASE WHEN line IS NULL THEN 'missing'
                   WHEN NOT {all_integers("line")} THEN 'not_integer'
                   WHEN len(v) <> 3072 THEN 'bad_width'
                   WHEN {is_valid_vector("v", 3072, 255)} THEN 'ok'
                   ELSE 'out_of_range' END AS status
    FROM (SELECT *, {parse_values("line")} AS v FROM csv_lines WHERE folder = 'images'))"""

VALID_PAIRS = valid_pairs("csv_lines")

VALID_SCORES = f"""(
    WITH sound AS (
        SELECT DISTINCT ON (score_id) *, logits::DOUBLE[] AS z, list_max(logits)::DOUBLE AS top
        FROM logit_rows
        WHERE {is_valid_vector("label_vec", 100, 1)} AND len(logits) = 100
          AND len(list_filter(logits, lambda v: isfinite(v))) = 100),
    spread AS (
        SELECT *, ln(list_sum(list_transform(z, lambda v: exp(v - top)))) AS spread FROM sound)
    SELECT score_id, run_id, step, example_id, scored_at,
           {decode_one_hot("label_vec")} AS label,
           (list_position(z, top) - 1)::INTEGER AS prediction,
           list_sum(list_transform(z, lambda v, k: floor(label_vec[k]) * (top - v + spread)))
               AS loss
    FROM spread)"""

PARSED_LINES = f"""(
    WITH parts AS (
        SELECT DISTINCT run_id, shard_id, line_no,
               regexp_extract(line, '{_PREDICTION}', ['time', 'label', 'prediction']) AS part
        FROM prediction_lines),
    timed AS (
        SELECT *, CASE WHEN part.time >= '0001' THEN TRY_CAST(part.time AS TIMESTAMP) END AS utc
        FROM parts)
    SELECT run_id, shard_id, line_no, utc IS NOT NULL AS well_formed, utc AS scored_at,
           CASE WHEN well_formed THEN TRY_CAST(part.label AS INTEGER) END AS label,
           CASE WHEN well_formed THEN TRY_CAST(part.prediction AS INTEGER) END AS prediction
    FROM timed)"""
