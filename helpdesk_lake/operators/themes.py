"""What customers write about with their ratings: bugs, usage questions and feature requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpdesk_lake.operators.reports import csat_remarks_feed

#: Beginnings of words and phrases, English and French, that give a theme away; upper and lower case are alike.
THEME_SIGNS = {
    "bug": (
        "bug", "broken", "crash", "error", "fails", "failed", "failing", "doesn't work", "does not work", "not working", "slow", "real fix",
        "erreur", "plante", "panne", "ne marche pas", "ne fonctionne pas", "marche plus", "fonctionne plus", "lent", "pas réglé",
    ),
    "usage question": (
        "how do", "how to", "how can", "where do i", "where can", "where is", "can't find", "cannot find", "don't understand", "didn't understand",
        "comment faire", "comment puis", "où trouver", "où est", "je ne trouve pas", "pas compris", "comprends pas",
    ),
    "feature request": (
        "feature", "would be nice", "would be great", "wish", "please add", "missing option", "it should be possible",
        "fonctionnalité", "serait bien", "serait utile", "il manque", "pourriez-vous ajouter", "ajoutez",
    ),
}


def remark_themes(facts: DataFrame) -> DataFrame:
    """One row per written remark and theme, with the rating; ``other`` where no theme shows.

    A remark that touches several themes has a row for each.
    """
    # Typed and typographic apostrophes are alike.
    text = F.lower(F.translate("csat_remark", "’", "'"))
    found = [F.when(text.rlike(rf"(?U)\b(?:{'|'.join(signs)})"), F.lit(theme)) for theme, signs in THEME_SIGNS.items()]
    themes = F.array_compact(F.array(*found))
    themes = F.when(F.size(themes) > 0, themes).otherwise(F.array(F.lit("other")))
    return csat_remarks_feed(facts).select(
        "conversation_id", F.explode(themes).alias("theme"), "csat_created_at", "csat_rating", "csat_remark"
    )
