"""Models that follow each conversation's events in order: waits, holders and the backlog.

A conversation may own a large share of all events, so every step that depends on
the events before it goes through :func:`add_earlier`, which works in time slices.
Events are ordered by time, then id, NULL ids first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helpdesk_lake.functions.metrics import boundary_diff
from helpdesk_lake.operators.ordered import add_earlier
from helpdesk_lake.operators.reports import scoped_facts
from helpdesk_lake.sources.tables import stored

EVENT_ORDER = ("created_at", "part_id")


def is_customer_message() -> Column:
    """A message written by a customer, known (``user``) or not yet (``lead``)."""
    return F.col("is_message") & F.col("author_type").isin("user", "lead")


def reply_waits(parts: DataFrame) -> DataFrame:
    """Every wait of a customer for a human reply, one row each.

    A wait begins with the first customer message since the last reply and ends
    with the next one; only a conversation's last wait can be unanswered.  Messages
    by bots neither begin nor end one.  ``wait_seconds`` counts second boundaries.
    """
    reply = F.col("is_reply")
    messages = parts.filter(
        F.col("conversation_id").isNotNull() & F.col("is_message") & (F.col("is_admin") | is_customer_message())
    ).select("conversation_id", "created_at", "part_id", "author_id", F.col("is_admin").alias("is_reply"))
    # All customer messages between two replies have the same number of replies before them, as has the later reply.
    numbered = add_earlier(messages, "conversation_id", EVENT_ORDER, counts={"nb_replies": reply})
    waits = (
        numbered.groupBy("conversation_id", "nb_replies")
        .agg(
            F.min(F.when(~reply, F.col("created_at"))).alias("waiting_since"),
            F.count_if(~reply).alias("nb_customer_messages"),
            F.max(F.when(reply, F.col("created_at"))).alias("replied_at"),
            F.max(F.when(reply, F.col("author_id"))).alias("replied_by"),
        )
        .filter("nb_customer_messages > 0")
    )
    counted = add_earlier(waits, "conversation_id", ("waiting_since", "nb_replies"), counts={"nb_before": F.lit(True)})
    return counted.select(
        "conversation_id",
        (F.col("nb_before") + 1).alias("wait_no"),
        "waiting_since",
        "nb_customer_messages",
        "replied_at",
        "replied_by",
        boundary_diff("second", F.col("waiting_since"), F.col("replied_at")).alias("wait_seconds"),
    )


def assignee_history(parts: DataFrame, messages: DataFrame) -> DataFrame:
    """Who held each conversation and when: one row per spell of assignments to the same target.

    A spell lasts until the next one begins; the last one stays open, whether the
    conversation is closed or not.  ``nb_messages`` counts the messages that the
    holder sent during the spell.  Teams and bots hold conversations too.
    """
    key, assignee = "conversation_id", F.col("assigned_to_id")
    assignments = parts.filter(F.col("is_assignment") & assignee.isNotNull() & F.col(key).isNotNull()).select(
        key, *EVENT_ORDER, "assigned_to_id", "assigned_to_type"
    )
    followed = add_earlier(assignments, key, EVENT_ORDER, latest={"previous_id": assignee})
    starts = followed.filter(~F.col("previous_id").eqNullSafe(assignee)).drop("previous_id")
    numbered = add_earlier(starts, key, EVENT_ORDER, counts={"nb_before": F.lit(True)})
    spells = add_earlier(
        numbered.withColumn("spell_no", F.col("nb_before") + 1).drop("nb_before"),
        key, ("created_at", "spell_no"), latest={"released_at": F.col("created_at")}, backwards=True,
    )

    # Each message belongs to the last spell that began before it or at the same time.
    holder = F.struct("spell_no", "assigned_to_id")
    sent = messages.filter(F.col(key).isNotNull() & F.col("admin_id").isNotNull()).select(
        key, F.col("sent_at").alias("created_at"), F.lit(None).cast("bigint").alias("spell_no"), F.col("admin_id").alias("assigned_to_id")
    )
    line = spells.select(key, "created_at", "spell_no", "assigned_to_id").unionAll(sent)
    # A message sorts behind the spells of its time.
    line = line.withColumn("rank", F.coalesce("spell_no", F.lit((1 << 63) - 1)))
    matched = add_earlier(line, key, ("created_at", "rank"), latest={"holder": F.when(F.col("spell_no").isNotNull(), holder)})
    written = (
        matched.filter(F.col("spell_no").isNull() & (F.col("holder.assigned_to_id") == assignee))
        .groupBy(key, F.col("holder.spell_no").alias("spell_no"))
        .agg(F.count(F.lit(1)).alias("nb_messages"))
    )
    return spells.join(written, [key, "spell_no"], "left").select(
        key,
        "spell_no",
        assignee.alias("assignee_id"),
        F.col("assigned_to_type").alias("assignee_type"),
        F.col("created_at").alias("assigned_at"),
        "released_at",
        boundary_diff("minute", F.col("created_at"), F.col("released_at")).alias("held_minutes"),
        F.coalesce("nb_messages", F.lit(0)).alias("nb_messages"),
    )


def closings_and_reopenings(facts: DataFrame, parts: DataFrame) -> DataFrame:
    """The events that really close or reopen a support conversation, which is open at first.

    A close counts only while the conversation is open and an open only while it is
    closed; events before its creation count as nothing.
    """
    created = scoped_facts(facts).select("conversation_id", "conversation_created_at")
    switches = parts.filter(F.col("part_group").isin("Close", "Open")).select("conversation_id", *EVENT_ORDER, "part_group")
    switches = switches.join(created, "conversation_id").filter("created_at >= conversation_created_at")
    followed = add_earlier(switches, "conversation_id", EVENT_ORDER, latest={"previous_group": F.col("part_group")})
    return followed.filter(F.coalesce("previous_group", F.lit("Open")) != F.col("part_group")).drop("previous_group")


def daily_backlog(facts: DataFrame, parts: DataFrame) -> DataFrame:
    """Support conversations created, closed, reopened and still open at the end of each UTC day.

    One row per day from the first creation to the last change, days without any included.
    """
    created = scoped_facts(facts).select(
        F.to_date("conversation_created_at").alias("date_day"), F.lit("created").alias("change")
    )
    changed = closings_and_reopenings(facts, parts).select(
        F.to_date("created_at").alias("date_day"),
        F.when(F.col("part_group") == "Close", F.lit("closed")).otherwise(F.lit("reopened")).alias("change"),
    )
    counts = [F.count_if(F.col("change") == kind).alias(f"nb_{kind}") for kind in ("created", "closed", "reopened")]
    daily = created.unionAll(changed).filter("date_day IS NOT NULL").groupBy("date_day").agg(*counts)
    # One row per day from here on.
    next_day = F.lead("date_day").over(Window.orderBy("date_day"))
    gaps = daily.withColumn("_until", F.coalesce(F.date_sub(next_day, 1), F.col("date_day")))
    days = gaps.select("*", F.explode(F.sequence("date_day", "_until")).alias("_day"))
    own = F.col("_day") == F.col("date_day")
    filled = days.select(
        F.col("_day").alias("date_day"),
        *[F.when(own, F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("nb_created", "nb_closed", "nb_reopened")],
    )
    change = F.col("nb_created") + F.col("nb_reopened") - F.col("nb_closed")
    return filled.withColumn("nb_open", F.sum(change).over(Window.orderBy("date_day"))).orderBy("date_day")


def resolution_time_split(facts: DataFrame, parts: DataFrame) -> DataFrame:
    """Seconds that each closed support conversation waited for the team, for the customer, snoozed and closed.

    A conversation waits for the team at first and after a customer's message, for the
    customer after an agent's.  Only an ``Open`` event ends a closed spell; messages
    and snoozes in between count as nothing.  The four columns add up to the time from
    creation to the last close; events before creation count as happening at creation.
    """
    key, group = "conversation_id", F.col("part_group")
    created, closed = F.col("conversation_created_at"), F.col("closed_at")
    solved = scoped_facts(facts).filter(closed >= created).select(key, created, closed)
    leads_to = (
        F.when(group == "Close", "closed")
        .when(group == "Open", "open")
        .when(group == "Snooze", "snoozed")
        .when(is_customer_message(), "team")
        .when(F.col("is_message") & (F.col("author_type") == "admin"), "customer")
    )
    events = parts.select(key, *EVENT_ORDER, leads_to.alias("leads_to")).filter(F.col("leads_to").isNotNull())

    kind = F.col("leads_to")
    gated = add_earlier(events.join(solved, key), key, EVENT_ORDER, latest={"gate": F.when(kind.isin("closed", "open"), kind)})
    heard = gated.filter((F.coalesce("gate", F.lit("open")) == "open") | (kind == "open")).drop("gate")
    # Opening returns a closed or snoozed conversation to the team, and leaves one that waits for the customer as it is.
    followed = add_earlier(heard, key, EVENT_ORDER, latest={"before": F.when(kind != "open", kind)})
    state = F.when(kind != "open", kind).when(F.col("before") == "customer", "customer").otherwise("team")
    states = followed.withColumn("state", state).drop("leads_to", "before")
    spells = add_earlier(states, key, EVENT_ORDER, latest={"next_at": F.col("created_at")}, backwards=True)

    def within(moment: Column) -> Column:
        return F.least(F.greatest(moment, created), closed)

    seconds = boundary_diff("second", within(F.col("created_at")), within(F.coalesce("next_at", closed)))
    others = ("customer", "snoozed", "closed")
    spent = spells.groupBy(key).agg(*[F.sum(F.when(F.col("state") == s, seconds).otherwise(0)).alias(f"{s}_seconds") for s in others])
    filled = solved.join(spent, key, "left").fillna(0, [f"{s}_seconds" for s in others])
    rest = boundary_diff("second", created, closed) - sum(F.col(f"{s}_seconds") for s in others)
    return filled.select(key, rest.alias("team_seconds"), *[f"{s}_seconds" for s in others])


def agent_open_load(facts: DataFrame, parts: DataFrame, support: DataFrame) -> DataFrame:
    """Open support conversations that each support agent holds: most at once, mean and at the end of each UTC day.

    A conversation counts for the agent it was last assigned to, as long as it is open.
    Every agent has a row for every day of :func:`daily_backlog`.
    """
    key, day_micros = "conversation_id", 86_400_000_000
    scope = scoped_facts(facts).select(key, "conversation_created_at")
    nobody = F.lit(None).cast("string")
    # A conversation's creation sorts before whatever happens at the same time.
    begun = scope.select(key, F.col("conversation_created_at").alias("created_at"), F.lit(0).alias("rank"), F.lit(None).cast("bigint").alias("part_id"), F.lit(True).alias("opens"), nobody.alias("assignee"))
    switched = closings_and_reopenings(facts, parts).select(key, "created_at", F.lit(1).alias("rank"), "part_id", (F.col("part_group") == "Open").alias("opens"), nobody.alias("assignee"))
    switches = stored(begun.unionAll(switched), "switches")
    first, last = switches.agg(F.to_date(F.min("created_at")), F.to_date(F.max("created_at"))).first()
    assigned = parts.filter(F.col("is_assignment") & F.col("assigned_to_id").isNotNull()).join(scope, key, "left_semi")
    assigned = assigned.select(key, "created_at", F.lit(1).alias("rank"), "part_id", F.lit(None).cast("boolean").alias("opens"), F.col("assigned_to_id").alias("assignee"))

    opens, assignee = F.col("opens"), F.col("assignee")
    line = add_earlier(switches.unionAll(assigned), key, ("created_at", "rank", "part_id"), latest={"was_open": opens, "held_by": assignee})
    before = F.when(F.col("was_open"), F.col("held_by"))
    after = F.when(F.coalesce(opens, "was_open"), F.coalesce(assignee, "held_by"))
    moved = line.filter(~before.eqNullSafe(after)).select(
        "created_at", F.inline(F.array(F.struct(before.alias("admin_id"), F.lit(-1).alias("change")), F.struct(after.alias("admin_id"), F.lit(1).alias("change"))))
    )
    days = support.select("admin_id", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("date_day"))
    midnights = days.select(F.col("date_day").cast("timestamp").alias("created_at"), "admin_id", F.lit(0).alias("change"))
    # Changes at one moment are netted first, so that a state without duration never counts.
    net = moved.join(support, "admin_id", "left_semi").select("created_at", "admin_id", "change").unionAll(midnights)
    net = net.groupBy("admin_id", "created_at").agg(F.sum("change").alias("change")).withColumn("date_day", F.to_date("created_at"))

    moment = Window.partitionBy("admin_id", "date_day").orderBy("created_at")
    left_of_day = day_micros - (F.unix_micros("created_at") - F.unix_micros(F.col("date_day").cast("timestamp")))
    daily = net.withColumn("held", F.sum("change").over(moment)).groupBy("admin_id", "date_day").agg(
        F.max("held").alias("highest"), F.sum("change").alias("change"), F.sum(F.col("change") * left_of_day).alias("micros")
    )
    carried = F.coalesce(F.sum("change").over(Window.partitionBy("admin_id").orderBy("date_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return daily.withColumn("carried", carried).select(
        "admin_id",
        "date_day",
        (F.col("carried") + F.col("highest")).alias("max_open"),
        (F.col("carried") + F.col("micros") / day_micros).alias("avg_open"),
        (F.col("carried") + F.col("change")).alias("nb_open_end"),
    )
