"""Rules that a delivered product model should satisfy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    count_if,
    expr,
    lit,
    when,
)

from nextbuy.operators.baskets import PAIR
from nextbuy.operators.skew import flag_presence

# Each rule with the condition under which a row breaks it. NaN compares above 1.
MODEL_RULES = {
    "null_id": "wareskucode is null or nextproductid is null",
    "null_figure": (
        "producttotalorder is null or notlastnum is null or frequency is null or tgoods is null"
    ),
    "score_range": "tgoods < 0 or tgoods > 1",
    "count_order": "frequency < 1 or frequency > notlastnum or notlastnum > producttotalorder",
    "unknown_product": (
        "(wareskucode is not null and not product_known)"
        " or (nextproductid is not null and not next_known)"
    ),
    "repeated_pair": "pair_repeats",
    "mixed_support": "support_varies",
}


def validate_model_rows(model: DataFrame, products: DataFrame) -> DataFrame:
    """Add `broken_rules`, the array of the names of the rules that each row breaks."""
    catalogue = products.select("wareskucode")
    repeated = model.groupBy(*PAIR).count().filter("count > 1").select(*PAIR)
    varies = F.min("producttotalorder") != F.max("producttotalorder")
    mixed = (
        model.groupBy("wareskucode")
        .agg(varies.alias("varies"))
        .filter("varies")
        .drop("varies")
    )

    rows = flag_presence(model, catalogue, ["wareskucode"], "product_known")
    rows = flag_presence(rows, catalogue, ["nextproductid"], "next_known")
    rows = flag_presence(rows, repeated, PAIR, "pair_repeats")
    rows = flag_presence(rows, mixed, ["wareskucode"], "support_varies")
    verdicts = [when(expr(condition), name) for name, condition in MODEL_RULES.items()]
    return rows.select(
        *model.columns, array_compact(array(*verdicts)).alias("broken_rules")
    )


def summarize_rule_violations(failing: DataFrame, total_rows: int) -> DataFrame:
    """One row per rule with the number of judged rows that break it, even if none does."""
    counts = failing.agg(
        *(
            count_if(array_contains("broken_rules", name)).alias(name)
            for name in MODEL_RULES
        )
    )
    report = counts.unpivot([], list(MODEL_RULES), "rule_name", "failed_rows")
    return report.withColumn("total_rows", lit(total_rows).cast("long"))
