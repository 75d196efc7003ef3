"""The warehouse's standard reports and their variants.

Every report takes typed warehouse tables (the stored tables, or the
accepted rows of a load) and returns a lazy DataFrame.  Reports that join a
child table to its parent first aggregate the child per parent key: a key
that holds a third of all rows is then combined on the map side, and the
join that follows matches one row to one row.  Means come from exact sums
(see ``staffhouse.functions.measures``), so they do not depend on that plan
shape.

Column names of the results follow the reports' published layout.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staffhouse.session import broadcast_if_small

from staffhouse.functions import (
    day_serial_month,
    exact_mean,
    exact_sum,
    integer_sum,
    labelled,
    mean_of,
    month_range,
    plain_decimal_text,
    round_half_even,
)

# Default parameters of the hiring reports: January to May 2005.
HIRING_FROM = dt.date(2005, 1, 1)
HIRING_TO = dt.date(2005, 5, 31)
HIRING_YEAR, HIRING_FIRST_MONTH, HIRING_LAST_MONTH = 2005, 1, 5
HIRING_FROM_INSTANT = dt.datetime(2005, 1, 1, 0, 0)
HIRING_TO_INSTANT = dt.datetime(2005, 5, 31, 0, 0)

# The hiring reports count hires at the company that carries this id.
HIRING_COMPANY_ID = 10

# Lateness beyond which an absence line counts as late, in days.
LATE_AFTER_DAYS = 30


def _desc_nulls_last(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _asc_nulls_last(c: str) -> Column:
    return F.col(c).asc_nulls_last()


# Headcount and salary ---------------------------------------------------------


def company_headcount_salary(
    employees: DataFrame,
    companies: DataFrame,
    lowest_mean_first: bool = False,
    ignore_case: bool = False,
) -> DataFrame:
    """Headcount and mean salary per country and company name.

    Employees join companies on company_id; employees without a matching
    company drop out.  Companies with equal name and country merge into one
    row.  With ``ignore_case``, names and countries are compared lower-cased
    and shown that way.  Ordered by headcount descending, then mean salary
    descending (ascending with ``lowest_mean_first``), nulls last.

    Columns: Country, Company_Name, total_employes, salaire_moyen.
    """
    per_company = (
        employees.where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            integer_sum("salary").alias("_sum"),
            F.count("salary").alias("_k"),
        )
    )
    joined = per_company.join(
        companies.select("company_id", "company_name", "country"), "company_id"
    )
    country, name = F.col("country"), F.col("company_name")
    if ignore_case:
        country, name = F.lower(country), F.lower(name)
    report = (
        joined.groupBy(country.alias("Country"), name.alias("Company_Name"))
        .agg(
            F.sum("_n").alias("total_employes"),
            F.sum("_sum").alias("_sum"),
            F.sum("_k").alias("_k"),
        )
        .select(
            "Country",
            "Company_Name",
            "total_employes",
            mean_of("_sum", "_k").alias("salaire_moyen"),
        )
    )
    mean_order = F.col("salaire_moyen").asc_nulls_last() if lowest_mean_first else _desc_nulls_last(
        "salaire_moyen"
    )
    return report.orderBy(
        F.col("total_employes").desc(), mean_order, _asc_nulls_last("Country"), _asc_nulls_last("Company_Name")
    )


def company_salary_labelled(headcount: DataFrame) -> DataFrame:
    """The headcount report with means rounded for display and labelled when missing.

    Columns: Country, Company_Name, total_employes, salaire_arrondi, salaire_texte.
    """
    rounded = round_half_even("salaire_moyen", 2)
    return headcount.select(
        "Country",
        "Company_Name",
        "total_employes",
        rounded.alias("salaire_arrondi"),
        labelled(plain_decimal_text(rounded)).alias("salaire_texte"),
    )


def report_text_lines(labelled_report: DataFrame) -> DataFrame:
    """One readable line per row of the labelled headcount report, in its order.

    Missing countries or names print as 'None'.  Column: line.
    """
    def text(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("None"))

    return labelled_report.select(
        F.concat(
            F.lit("Pays: "),
            text("Country"),
            F.lit(", Entreprise: "),
            text("Company_Name"),
            F.lit(", Total Employés: "),
            F.col("total_employes").cast("string"),
            F.lit(", Salaire Moyen: "),
            F.col("salaire_texte"),
        ).alias("line")
    )


def _line(*parts: tuple[str, Column]) -> Column:
    """Labels and values joined by ', '; a missing value prints as 'None'."""
    texts = [F.concat(F.lit(f"{label}: "), F.coalesce(value.cast("string"), F.lit("None"))) for label, value in parts]
    return F.concat_ws(", ", *texts).alias("line")


def hires_text_line(grouped_count: DataFrame) -> DataFrame:
    """The hire count as one line, also when the grouped count has no row."""
    found = F.concat(F.lit("Total employés : "), F.max("total_employes").cast("string"))
    return grouped_count.agg(F.coalesce(found, F.lit("Aucun employé trouvé dans cette période.")).alias("line"))


def bonus_text_lines(bonus: DataFrame) -> DataFrame:
    """One line per row of the mean-bonus report, in its order."""
    mean = labelled(plain_decimal_text(round_half_even("bonus_moyennes", 2)))
    people = [("Sexe", F.col("Sex")), ("Âge", F.col("Age")), ("Grade", F.col("Grade"))]
    return bonus.select(_line(*people, ("Bonus Moyen", mean)))


def bonus_listing_text_lines(listing: DataFrame) -> DataFrame:
    """One line per review of the named bonus listing, in its order."""
    people = [("Nom", F.col("Employee Name")), ("Sexe", F.col("Sex")), ("Âge", F.col("Age")), ("Grade", F.col("Grade"))]
    return listing.select(_line(*people, ("Bonus", F.col("Performance Bonus"))))


def absence_text_lines(absences: DataFrame) -> DataFrame:
    """One line per month of the absence report, in its order."""
    return absences.select(_line(("Mois", F.col("mois")), ("Total Absences", F.col("total_absence"))))


# Hiring -----------------------------------------------------------------------


def _companies_named(companies: DataFrame, company_name: "str | DataFrame") -> DataFrame:
    """Ids of every company named exactly ``company_name``.

    ``company_name`` is a name, or a frame whose ``company_name`` column holds
    the wanted names (for instance the name of one company id), matched
    without bringing it to the driver.
    """
    if isinstance(company_name, DataFrame):
        wanted = company_name.select("company_name").where(F.col("company_name").isNotNull()).distinct()
        return companies.join(wanted, "company_name", "left_semi").select("company_id")
    return companies.where(F.col("company_name") == F.lit(company_name)).select("company_id")


def _hires_at(employees: DataFrame, companies: DataFrame, company_name: "str | DataFrame") -> DataFrame:
    """Employees of every company named exactly ``company_name``."""
    return employees.join(_companies_named(companies, company_name), "company_id", "left_semi")


def hires_in_period(
    employees: DataFrame,
    companies: DataFrame,
    company_name: str,
    start: dt.date = HIRING_FROM,
    end: dt.date = HIRING_TO,
) -> DataFrame:
    """Employees hired by companies named ``company_name`` from ``start`` to ``end``.

    Whole days, both ends inclusive.  Always one row.  Column: total_employes.
    """
    hired = employees.where(F.col("hire_date").between(F.lit(start), F.lit(end)))
    return _hires_at(hired, companies, company_name).agg(F.count(F.lit(1)).alias("total_employes"))


def hires_in_months(
    employees: DataFrame,
    companies: DataFrame,
    company_name: str,
    year: int = HIRING_YEAR,
    first_month: int = HIRING_FIRST_MONTH,
    last_month: int = HIRING_LAST_MONTH,
) -> DataFrame:
    """Employees hired in ``year`` from ``first_month`` to ``last_month`` inclusive.

    The months become one date range, which a Parquet scan can prune on.
    Always one row.  Column: total_employes.
    """
    start, after = month_range(year, first_month, last_month)
    hired = employees.where(
        (F.col("hire_date") >= F.lit(start)) & (F.col("hire_date") < F.lit(after))
    )
    return _hires_at(hired, companies, company_name).agg(F.count(F.lit(1)).alias("total_employes"))


def _instant(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of any session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _hired_between_instants(employees, companies, company_name, start, end) -> DataFrame:
    hired = employees.where(F.col("hire_instant").between(_instant(start), _instant(end)))
    return _hires_at(hired, companies, company_name)


def hires_between_instants(
    employees: DataFrame,
    companies: DataFrame,
    company_name: str,
    start: dt.datetime = HIRING_FROM_INSTANT,
    end: dt.datetime = HIRING_TO_INSTANT,
) -> DataFrame:
    """Hires whose instant, time of day included, lies in [start, end].

    Needs the ``hire_instant`` column.  Always one row.  Column: total_employes.
    """
    hired = _hired_between_instants(employees, companies, company_name, start, end)
    return hired.agg(F.count(F.lit(1)).alias("total_employes"))


def hires_grouped_count(
    employees: DataFrame,
    companies: DataFrame,
    company_name: str,
    start: dt.datetime = HIRING_FROM_INSTANT,
    end: dt.datetime = HIRING_TO_INSTANT,
) -> DataFrame:
    """The instant-based count grouped under one constant key: no row when nothing matches.

    Column: total_employes.
    """
    hired = _hired_between_instants(employees, companies, company_name, start, end)
    return (
        hired.groupBy(F.lit(None).alias("_id"))
        .agg(F.count(F.lit(1)).alias("total_employes"))
        .select("total_employes")
    )


def hires_by_company_month(employees: DataFrame) -> DataFrame:
    """Hires per company and calendar month over the whole history.

    Columns: company_id, hire_year, hire_month, hires.
    """
    return (
        employees.where(F.col("company_id").isNotNull() & F.col("hire_date").isNotNull())
        .groupBy(
            "company_id",
            F.year("hire_date").alias("hire_year"),
            F.month("hire_date").alias("hire_month"),
        )
        .agg(F.count(F.lit(1)).alias("hires"))
    )


# Bonuses ----------------------------------------------------------------------


def _reviews_per_employee(reviews: DataFrame) -> DataFrame:
    """Per employee: review lines, exact bonus total, bonus count and largest bonus."""
    return (
        reviews.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("_reviews"),
            exact_sum("performance_bonus").alias("_bonus_sum"),
            F.count("performance_bonus").alias("_bonus_n"),
            F.max("performance_bonus").alias("_bonus_max"),
        )
    )


def bonus_by_demographic(employees: DataFrame, reviews: DataFrame, nested: bool = False) -> DataFrame:
    """Mean bonus per sex, age and grade over all reviews, highest first.

    Each review counts once, so an employee weighs once per review.  With
    ``nested`` the group key is one struct column ``_id``.

    Columns: Sex, Age, Grade, bonus_moyennes (or _id, bonus_moyennes).
    """
    joined = _reviews_per_employee(reviews).join(
        employees.select("employee_id", "sex", "age", "grade"), "employee_id"
    )
    report = (
        joined.groupBy(F.col("sex").alias("Sex"), F.col("age").alias("Age"), F.col("grade").alias("Grade"))
        .agg(F.sum("_bonus_sum").alias("_sum"), F.sum("_bonus_n").alias("_n"))
        .select("Sex", "Age", "Grade", exact_mean("_sum", "_n").alias("bonus_moyennes"))
        .orderBy(
            _desc_nulls_last("bonus_moyennes"),
            _asc_nulls_last("Sex"),
            _asc_nulls_last("Age"),
            _asc_nulls_last("Grade"),
        )
    )
    if nested:
        report = report.select(F.struct("Sex", "Age", "Grade").alias("_id"), "bonus_moyennes")
    return report


def bonus_listing(employees: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every review with its employee's id, sex, age and grade, highest bonus first.

    No limit.  Columns: Employee_ID, Sex, Age, Grade, Performance_Bonus.
    """
    joined = reviews.where(F.col("employee_id").isNotNull()).join(
        employees.select("employee_id", "sex", "age", "grade"), "employee_id"
    )
    return joined.select(
        F.col("employee_id").alias("Employee_ID"),
        F.col("sex").alias("Sex"),
        F.col("age").alias("Age"),
        F.col("grade").alias("Grade"),
        F.col("performance_bonus").alias("Performance_Bonus"),
    ).orderBy(_desc_nulls_last("Performance_Bonus"), F.col("Employee_ID").asc())


def bonus_listing_named(employees: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every review under its employee's name, highest bonus first.

    No limit.  Columns: Employee Name, Sex, Age, Grade, Performance Bonus.
    """
    joined = reviews.where(F.col("employee_id").isNotNull()).join(
        employees.select("employee_id", "name", "sex", "age", "grade"), "employee_id"
    )
    return joined.orderBy(_desc_nulls_last("performance_bonus"), F.col("employee_id").asc()).select(
        F.col("name").alias("Employee Name"),
        F.col("sex").alias("Sex"),
        F.col("age").alias("Age"),
        F.col("grade").alias("Grade"),
        F.col("performance_bonus").alias("Performance Bonus"),
    )


def bonus_by_company(reviews: DataFrame, employees: DataFrame, companies: DataFrame) -> DataFrame:
    """Review count, mean and largest bonus per company.

    Columns: company_id, Country, Company_Name, reviews, mean_bonus, max_bonus.
    """
    per_company = (
        _reviews_per_employee(reviews)
        .join(employees.select("employee_id", "company_id"), "employee_id")
        .groupBy("company_id")
        .agg(
            F.sum("_reviews").alias("reviews"),
            F.sum("_bonus_sum").alias("_sum"),
            F.sum("_bonus_n").alias("_n"),
            F.max("_bonus_max").alias("max_bonus"),
        )
    )
    return per_company.join(companies, "company_id").select(
        "company_id",
        F.col("country").alias("Country"),
        F.col("company_name").alias("Company_Name"),
        "reviews",
        exact_mean("_sum", "_n").alias("mean_bonus"),
        "max_bonus",
    )


# Absences ---------------------------------------------------------------------


def _absence_totals(absences: DataFrame, month: Column) -> DataFrame:
    return (
        absences.groupBy(month.alias("mois"))
        .agg(F.sum(F.col("absence_days").cast("long")).alias("total_absence"))
        .orderBy(_desc_nulls_last("total_absence"), _asc_nulls_last("mois"))
    )


def absences_by_month(absences: DataFrame) -> DataFrame:
    """Total absence days per calendar month of the absence date, years merged.

    Lines without a date form one group with a NULL month.
    Columns: mois, total_absence.
    """
    return _absence_totals(absences, F.month("absence_date"))


def absences_by_year_month(absences: DataFrame) -> DataFrame:
    """Total absence days and lines per calendar year and month of the absence date.

    Years stay apart, so the totals are the final values a watermarked stream
    closes month by month; undated lines are left out.
    Columns: absence_year, absence_month, total_absence, lines.
    """
    dated = absences.where(F.col("absence_date").isNotNull())
    return (
        dated.groupBy(
            F.year("absence_date").alias("absence_year"), F.month("absence_date").alias("absence_month")
        )
        .agg(
            F.sum(F.col("absence_days").cast("long")).alias("total_absence"),
            F.count(F.lit(1)).alias("lines"),
        )
        .orderBy("absence_year", "absence_month")
    )


def absences_by_serial_month(absences: DataFrame) -> DataFrame:
    """Absence totals grouped by the month of the day count read as a day serial.

    Reproduces a report that applies MONTH() to the number of days; the
    grouping has no business meaning.  Columns: mois, total_absence.
    """
    return _absence_totals(absences, day_serial_month("absence_days"))


def absence_totals_by_employee(absences: DataFrame) -> DataFrame:
    """Per employee: absence lines, total days, first and last absence date.

    Columns: employee_id, absence_lines, total_days, first_date, last_date.
    """
    return (
        absences.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("absence_lines"),
            F.sum(F.col("absence_days").cast("long")).alias("total_days"),
            F.min("absence_date").alias("first_date"),
            F.max("absence_date").alias("last_date"),
        )
    )


def absence_days_by_company(absences: DataFrame, employees: DataFrame, companies: DataFrame) -> DataFrame:
    """Total absence days and number of absent employees per company.

    Columns: company_id, Country, Company_Name, total_days, absent_employees.
    """
    per_employee = (
        absences.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.sum(F.col("absence_days").cast("long")).alias("_days"))
    )
    per_company = (
        per_employee.join(employees.select("employee_id", "company_id"), "employee_id")
        .groupBy("company_id")
        .agg(F.sum("_days").alias("total_days"), F.count(F.lit(1)).alias("absent_employees"))
    )
    return per_company.join(companies, "company_id").select(
        "company_id",
        F.col("country").alias("Country"),
        F.col("company_name").alias("Company_Name"),
        "total_days",
        "absent_employees",
    )


def absent_employees_by_month_approx(absences: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct absent employees per calendar month, in bounded memory.

    A HyperLogLog++ sketch per month; ``relative_error`` is its relative
    standard deviation.  Columns: mois, approx_employees.
    """
    return (
        absences.where(F.col("absence_date").isNotNull() & F.col("employee_id").isNotNull())
        .groupBy(F.month("absence_date").alias("mois"))
        .agg(F.approx_count_distinct("employee_id", relative_error).alias("approx_employees"))
    )


def late_absence_lines(
    absences: DataFrame, deliveries: DataFrame, lag_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """How late dated absence lines arrive, per month of arrival.

    ``absences`` must keep its ``delivery_id``.  The lag of a line is the
    number of days from its absence date to the day its file arrived.
    Columns: received_year, received_month, dated_lines, late_lines, max_lag.
    """
    # One row per delivered file: broadcast once its count is known to be small.
    arrivals = broadcast_if_small(deliveries.select("delivery_id", "received_at"))
    dated = absences.where(F.col("absence_date").isNotNull()).join(arrivals, "delivery_id")
    lag = F.datediff(F.to_date("received_at"), F.col("absence_date"))
    return (
        dated.select(
            F.year("received_at").alias("received_year"),
            F.month("received_at").alias("received_month"),
            lag.alias("_lag"),
        )
        .groupBy("received_year", "received_month")
        .agg(
            F.count(F.lit(1)).alias("dated_lines"),
            F.count(F.when(F.col("_lag") > lag_days, True)).alias("late_lines"),
            F.max("_lag").alias("max_lag"),
        )
    )


# Combined profiles ----------------------------------------------------------


def employee_activity_profile(employees: DataFrame, reviews: DataFrame, absences: DataFrame) -> DataFrame:
    """One row per employee summarising reviews and absences.

    Columns: employee_id, company_id, reviews, mean_bonus, absence_lines,
    total_absence_days.
    """
    review_stats = _reviews_per_employee(reviews)
    absence_stats = (
        absences.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum(F.col("absence_days").cast("long")).alias("_days"),
        )
    )
    return (
        employees.select("employee_id", "company_id")
        .join(review_stats, "employee_id", "left")
        .join(absence_stats, "employee_id", "left")
        .select(
            "employee_id",
            "company_id",
            F.coalesce(F.col("_reviews"), F.lit(0)).alias("reviews"),
            exact_mean("_bonus_sum", "_bonus_n").alias("mean_bonus"),
            F.coalesce(F.col("_lines"), F.lit(0)).alias("absence_lines"),
            F.coalesce(F.col("_days"), F.lit(0)).cast("long").alias("total_absence_days"),
        )
    )


# Periods and pay --------------------------------------------------------------------


def absence_periods(absences: DataFrame) -> DataFrame:
    """Absence lines merged into continuous periods per employee.

    A line covers as many calendar days as it counts, from its date on.  Lines that share
    a day or follow each other without a free day are one period, also through other
    lines.  Lines without employee, date or a day play no part.  Lines that begin on one
    day are merged first, so an employee's periods are found among distinct days.

    Columns: employee_id, first_day, last_day, days, absence_lines.
    """
    lines = absences.where("employee_id is not null and absence_date is not null and absence_days >= 1")
    days = lines.groupBy("employee_id", F.col("absence_date").alias("begin")).agg(
        F.date_add("begin", F.max("absence_days") - 1).alias("end"), F.count(F.lit(1)).alias("lines")
    )
    ahead = Window.partitionBy("employee_id").orderBy("begin")
    reached = F.max("end").over(ahead.rowsBetween(Window.unboundedPreceding, -1))
    joined = F.coalesce(F.col("begin") <= F.date_add(reached, 1), F.lit(False))
    starts = days.withColumn("_starts", (~joined).cast("int"))
    placed = starts.withColumn("_period", F.sum("_starts").over(ahead))
    return (
        placed.groupBy("employee_id", "_period")
        .agg(F.min("begin").alias("first_day"), F.max("end").alias("last_day"), F.sum("lines").alias("absence_lines"))
        .select(
            "employee_id",
            "first_day",
            "last_day",
            (F.datediff("last_day", "first_day") + 1).cast("long").alias("days"),
            "absence_lines",
        )
    )


def pay_gap_by_company(employees: DataFrame, companies: DataFrame) -> DataFrame:
    """Exact median salaries of women and men per company, and the gap in percent of the men's.

    Employees count who have a salary and are given as female or male, or as F or M, in
    any letter case.  Medians are merged from counts per distinct salary, so a company
    with very many employees needs no more memory than it has different salaries.

    Columns: company_id, company_name, women, men, median_women, median_men, gap_percent.
    """
    sex = F.lower(F.trim("sex"))
    woman, man = sex.isin("female", "f"), sex.isin("male", "m")
    medians = (
        employees.where(F.col("salary").isNotNull() & (woman | man))
        .groupBy("company_id")
        .agg(
            F.count_if(woman).alias("women"),
            F.count_if(man).alias("men"),
            F.median(F.when(woman, F.col("salary"))).alias("median_women"),
            F.median(F.when(man, F.col("salary"))).alias("median_men"),
        )
    )
    gap = 100 * (F.col("median_men") - F.col("median_women")) / F.col("median_men")
    return medians.join(companies.select("company_id", "company_name"), "company_id").select(
        "company_id",
        "company_name",
        "women",
        "men",
        "median_women",
        "median_men",
        F.when(F.col("median_men") != 0, gap).alias("gap_percent"),
    )


# The standard reports -------------------------------------------------------------


def hiring_company_name(companies: DataFrame, company_id: int = HIRING_COMPANY_ID) -> DataFrame:
    """The name of the accepted company with ``company_id``, as a one-column frame."""
    return companies.where(F.col("company_id") == company_id).select("company_name")


def standard_reports(
    companies: DataFrame, employees: DataFrame, reviews: DataFrame, absences: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """The five standard reports by name, each built when it is called."""
    return {
        "company_headcount_salary": lambda: company_headcount_salary(employees, companies),
        "hires_in_period": lambda: hires_in_period(employees, companies, hiring_company_name(companies)),
        "bonus_by_demographic": lambda: bonus_by_demographic(employees, reviews),
        "bonus_listing": lambda: bonus_listing(employees, reviews),
        "absences_by_month": lambda: absences_by_month(absences),
    }
