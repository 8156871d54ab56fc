"""Reference versions of the study's regressions, using pandas and dense fits. Each public method produces a query's rows."""

import math
from functools import cached_property
from itertools import product

import numpy as np
import pandas as pd

from tests.support.dense import drop_separated_groups, fit_dense

TIME_EFFECT_COLUMNS = ("eweek", "dow")
SURGICAL_BAN_CODINGS = ("surgical", "surgical2")
NEW = "new7_cases_per100k"
CUM = "cum_cases_per100k"
HOME = "stay_at_home_ne"
CONTROL_SETS = {
    "none": [],
    "new": [NEW],
    "new_home": [NEW, HOME],
    "cum": [CUM],
    "cum_home": [CUM, HOME],
}
BASE_TERMS = ["year20", "elective_ban", "holiday", "unemployment_rate"]
MAIN_TERMS = [*BASE_TERMS, "surgical2", NEW, HOME]
REORDERED_TERMS = [
    "year20",
    "elective_ban",
    "surgical2",
    "holiday",
    "unemployment_rate",
    NEW,
    HOME,
]
COHORT_CONTROLS = ["year20", "surgical2", "holiday", "unemployment_rate", NEW, HOME]
VISIT_OUTCOMES = [
    "visitors",
    "weekly_visit_counts",
    "weekly_visitor_counts",
    "distance_from_home",
    "median_dwell",
]
FLOW_OUTCOMES = ["within_state_visitors", "outof_state_visitors", "left_state_visitors"]
DWELL_OUTCOMES = ["visitors_dur_1h", "visitors_dur_1_4h", "visitors_dur_4h"]


def select_estimation_sample(df, y, terms, family="poisson", unit="placekey"):
    df = df.assign(y=y)
    df = df[
        np.isfinite(df[["y", *terms]].to_numpy(float)).all(axis=1)
        & ((df.y >= 0) | (family == "ols"))
    ]
    return drop_separated_groups(df, [[unit], TIME_EFFECT_COLUMNS], family)


def fit(df, y, terms, family="poisson", unit="placekey", cluster="state_fips"):
    y = df[y] if isinstance(y, str) else y
    return fit_dense(
        select_estimation_sample(df, y, terms, family, unit),
        terms,
        [[unit], TIME_EFFECT_COLUMNS],
        cluster,
        family,
    )


def likelihood_statistics(y, mu):
    log_factorial_sum = sum(math.lgamma(value + 1) for value in y)
    model_ll, null_ll = (
        (y * np.log(mean) - mean).sum() - log_factorial_sum for mean in (mu, y.mean())
    )
    deviance = 2 * (
        sum(y_i * math.log(y_i / mu_i) for y_i, mu_i in zip(y, mu) if y_i)
        - (y - mu).sum()
    )
    return {
        "deviance": deviance,
        "log_likelihood": model_ll,
        "pseudo_r2": 1 - model_ll / null_ll,
    }


def term_rows(result, terms=None, **key):
    """Return one row per term, with the query's columns plus the full result under ``fit``."""
    common_fields = dict(n_obs=len(result.rows), fit=result)
    return [
        dict(
            key,
            term=term,
            estimate=result.estimates[term],
            std_error=result.error(term),
            **common_fields,
        )
        for term in terms or result.estimates
    ]


def report_statistics(result):
    """Return a fit's summary statistics, keyed by report label."""
    df = result.rows
    terms = ["year20", "unemployment_rate"]
    if df.empty:
        return {"N": 0}
    wald_p = None
    if df.state_fips.nunique() > len(terms) and all(map(result.error, terms)):
        beta = np.array([result.estimates[term] for term in terms])
        wald_p = math.exp(
            -beta @ np.linalg.pinv(result.covariance.loc[terms, terms]) @ beta / 2
        )
    return {
        "N": len(df),
        "Mean outcome": result.response.mean(),
        "Squared correlation": np.corrcoef(result.response, result.fitted)[0, 1] ** 2,
        "Sites": df.placekey.nunique() if "placekey" in df else None,
        "States": df.state_fips.nunique(),
        "Wald p": wald_p,
        "Theta": result.theta,
        "Theta error": result.theta_error,
    }


def logged(values):
    return np.log(values.where(values > 0))


def snap_to_zero(value, tolerance):
    return 0.0 if value is not None and abs(value) < tolerance else value


class ReferenceRegressions:
    def __init__(self, table):
        self._frame = lambda name: table(name).to_pandas()

    @cached_property
    def _sites(self):
        return self._frame("site_sample").query("core == 1")

    @cached_property
    def _states(self):
        df = self._frame("state_sample").query("core == 1")
        return df.assign(w=df["pop"]).query("w > 0")

    @cached_property
    def _site_logs(self):
        df = self._sites.merge(self._frame("site_cohort_sample"))
        return {
            y: (df, np.log1p(df[y]) if y in VISIT_OUTCOMES[:3] else logged(df[y]))
            for y in VISIT_OUTCOMES
        }

    @cached_property
    def _state_logs(self):
        df = self._states.merge(self._frame("state_cohort_sample"))
        return {y: (df, logged(df[y])) for y in [*VISIT_OUTCOMES[1:3], *FLOW_OUTCOMES]}

    @cached_property
    def _main(self):
        return fit(self._sites, "visitors", MAIN_TERMS)

    @cached_property
    def _grid(self):
        return [
            (
                {"coding": coding, "controls": name},
                fit(
                    self._sites, "visitors", [*BASE_TERMS, coding, *CONTROL_SETS[name]]
                ),
            )
            for coding, name in product(SURGICAL_BAN_CODINGS, CONTROL_SETS)
        ]

    @cached_property
    def _site_cohorts(self):
        period_specs = {
            y: (
                ("elective_days", (-21, -14))
                if y == "visitors"
                else ("elective_weeks", (-3, -2))
            )
            for y in VISIT_OUTCOMES
        }
        return {
            y: _fit_cohort_model(*self._site_logs[y], "placekey", *period_specs[y])
            for y in VISIT_OUTCOMES
        }

    @cached_property
    def _state_cohorts(self):
        return {
            y: _fit_cohort_model(*log_sample, "state_fips", "elective_weeks", (-7,))
            for y, log_sample in self._state_logs.items()
        }

    def model_rows(self):
        columns = ["placekey", "date", "state_fips", "eweek", "dow", "y"]
        for family, y in product(("poisson", "probit"), VISIT_OUTCOMES[:2]):
            for row in select_estimation_sample(
                self._sites, self._sites[y], MAIN_TERMS, family
            )[columns].to_dict("records"):
                yield {"family": family, "outcome": y, **row}

    def poisson_daily_visits(self):
        return term_rows(self._main)

    def poisson_covariance(self):
        for (term_i, term_j), value in self._main.covariance.stack().items():
            yield {"term_i": term_i, "term_j": term_j, "covariance": value}

    def poisson_fitted_visits(self):
        df, beta = self._main.rows, self._main.estimates
        ban_effect = (beta["elective_ban"] or 0) * df.elective_ban + (
            beta["surgical2"] or 0
        ) * df.surgical2
        fitted = {
            "fitted_visitors": self._main.fitted,
            "fitted_without_bans": self._main.fitted / np.exp(ban_effect),
        }
        return df[["placekey", "date", "visitors"]].assign(**fitted).to_dict("records")

    def percent_effects(self):
        for term, beta in self._main.estimates.items():
            if beta is None:
                yield {
                    "term": term,
                    **dict.fromkeys(
                        ("effect", "effect_error", "z", "p_value", "stars")
                    ),
                }
                continue
            se = self._main.error(term)
            p = 1 - math.erf(abs(beta / se) / math.sqrt(2))
            stars = "*" * sum(p < alpha for alpha in (0.01, 0.05, 0.1))
            yield dict(
                term=term,
                effect=math.exp(beta) - 1,
                effect_error=math.exp(beta) * se,
                z=beta / se,
                p_value=p,
                stars=stars,
            )

    def run_study(self):
        for row in self.percent_effects():
            if row["term"] in ("elective_ban", "surgical2", HOME):
                change, error = (
                    row[name] and 100 * row[name] for name in ("effect", "effect_error")
                )
                yield dict(
                    term=row["term"],
                    percent_change=change,
                    percent_error=error,
                    n_obs=len(self._main.rows),
                )

    def poisson_control_grid(self):
        return [row for key, result in self._grid for row in term_rows(result, **key)]

    def fit_statistics(self):
        for key, result in self._grid:
            df = result.rows
            yield dict(
                key,
                n_obs=len(df),
                sites=df.placekey.nunique(),
                states=df.state_fips.nunique(),
                time_levels=df.groupby(list(TIME_EFFECT_COLUMNS)).ngroups,
                mean_outcome=df.y.mean(),
                squared_correlation=np.corrcoef(df.y, result.fitted)[0, 1] ** 2,
            )

    def custom_fit_statistics(self):
        for key, result in self._grid:
            y = result.response
            mu = result.fitted
            treated_df = result.rows.query("elective_ban == 1")
            statistics = {
                **likelihood_statistics(y, mu),
                "largest_error": np.abs(y - mu).max(),
                "treated_mean": treated_df.y.mean(),
                "treated_sites": treated_df.placekey.nunique(),
            }
            yield from (
                dict(key, statistic=name, value=float(value))
                for name, value in statistics.items()
            )

    def fits_by_stratum(self):
        """Fit the main model per stratum. Estimates and standard errors are NaN if there is no finite optimum."""
        sites_df = self._sites.merge(
            self._frame("site_roster")[["placekey", "naics_code"]]
        ).assign(all="all")
        for split in ("all", "state_fips", "naics_code"):
            for stratum, df in sites_df.groupby(split):
                sample_df = select_estimation_sample(df, df.visitors, MAIN_TERMS)
                try:
                    with np.errstate(invalid="raise"):
                        result = fit(df, "visitors", MAIN_TERMS, cluster="placekey")
                    terms = [
                        (term, beta, result.error(term))
                        for term, beta in result.estimates.items()
                    ]
                except ArithmeticError:
                    terms = [(term, math.nan, math.nan) for term in MAIN_TERMS]
                for term, beta, se in terms:
                    values = dict(
                        estimate=snap_to_zero(beta, 1e-6),
                        std_error=snap_to_zero(se, 1e-6),
                    )
                    counts = dict(
                        n_obs=len(sample_df), sites=sample_df.placekey.nunique()
                    )
                    yield dict(
                        split=split, stratum=str(stratum), term=term, **values, **counts
                    )

    def county_week_fits(self):
        df = self._sites.dropna(subset=["visitors", *MAIN_TERMS])
        fixed_effects = [["placekey"], ["dow"], ["county_fips", "eyear", "eweek"]]
        for family, y in (("ols", np.log1p(df.visitors)), ("poisson", df.visitors)):
            result = fit_dense(
                drop_separated_groups(df.assign(y=y), fixed_effects, family),
                MAIN_TERMS,
                fixed_effects,
                "state_fips",
                family,
            )
            county_weeks = result.rows.groupby(fixed_effects[2]).ngroups
            yield from (
                dict(row, county_weeks=county_weeks)
                for row in term_rows(result, family=family)
            )

    def weekly_shock_fits(self):
        df = self._sites.dropna(subset=["visitors", *MAIN_TERMS])
        for shocks, area_columns in (
            ("week", []),
            ("state_week", ["state_fips"]),
            ("county_week", ["county_fips"]),
        ):
            fixed_effects = [["placekey"], ["dow"], [*area_columns, "eyear", "eweek"]]
            sample_df = drop_separated_groups(
                df.assign(y=df.visitors), fixed_effects, "poisson"
            )
            result = fit_dense(
                sample_df,
                MAIN_TERMS,
                fixed_effects,
                "state_fips",
                "poisson",
                counted=(1,) if area_columns else (1, 2),
            )
            statistics = likelihood_statistics(result.response, result.fitted)
            yield from (row | statistics for row in term_rows(result, shocks=shocks))

    def county_ban_effects(self):
        df = select_estimation_sample(
            *self._site_logs["visitors"], COHORT_CONTROLS, "ols"
        )
        cohort_df = df[df.elective_start.notna() & ~df.elective_days.isin((-21, -14))]
        cells = cohort_df.groupby(
            ["county_fips", "elective_start", "elective_days"]
        ).groups
        df = df.join(
            pd.DataFrame(
                {str(key): df.index.isin(indices) for key, indices in cells.items()},
                df.index,
            )
        )
        result = fit_dense(
            df,
            [*map(str, cells), *COHORT_CONTROLS],
            [["placekey"], TIME_EFFECT_COLUMNS],
            "state_fips",
            "ols",
        )
        for key, indices in cells.items():
            beta = snap_to_zero(result.estimates[str(key)], 1e-6)
            se = snap_to_zero(result.error(str(key)), 1e-6)
            key_fields = zip(("county_fips", "cohort", "period"), key)
            yield dict(
                key_fields,
                estimate=beta,
                std_error=se,
                cell_rows=len(indices),
                n_obs=len(df),
            )

    def county_poisson_effects(self):
        df, key_columns = self._site_logs["visitors"][0], [
            "county_fips",
            "elective_start",
            "elective_days",
        ]
        df = df.assign(y=df.visitors).dropna(subset=["y", *COHORT_CONTROLS])
        df = drop_separated_groups(df, [["placekey"]], "poisson")
        df["elective_days"] = df.elective_days.clip(lower=-1)
        df["cell"] = df.groupby(key_columns, dropna=False).ngroup()
        cells = df.query("elective_days >= 0").groupby(key_columns).cell.first()
        df = drop_separated_groups(df, [["cell"], TIME_EFFECT_COLUMNS], "poisson")
        df = df.join(pd.DataFrame({str(cell): df.cell == cell for cell in cells}))
        result = fit_dense(
            df,
            [*map(str, cells), *COHORT_CONTROLS],
            [["placekey"], TIME_EFFECT_COLUMNS],
            "state_fips",
            "poisson",
        )
        for key, cell in cells.astype(str).items():
            beta = snap_to_zero(result.estimates[cell], 1e-6)
            se = snap_to_zero(result.error(cell), 1e-6)
            values = dict(
                estimate=beta,
                std_error=se,
                cell_rows=int(df[cell].sum()),
                n_obs=len(df),
            )
            values |= dict(effect=beta and math.expm1(beta), converged=True)
            yield dict(zip(("county_fips", "cohort", "period"), key), **values)

    def site_change_regression(self):
        exposures = [
            "elective_ban",
            "surgical2",
            HOME,
            NEW,
            "unemployment_rate",
            "surgical_site",
        ]
        grouped_2019, grouped_2020 = (
            self._sites.query(f"eyear == {year}").groupby("placekey")
            for year in (2019, 2020)
        )
        sites_df = (
            grouped_2020[exposures]
            .mean()
            .assign(log_pop=logged(grouped_2020["pop"].mean()))
        )
        sites_df.insert(0, "intercept", 1.0)
        for code in (621111, 621410, 622310):
            sites_df[f"naics_{code}"] = (
                self._frame("site_roster").set_index("placekey").naics_code == code
            ) * 1.0
        y = logged(grouped_2020.visitors.mean()) - logged(grouped_2019.visitors.mean())
        sites_df = sites_df.assign(y=y).dropna()
        y = sites_df.pop("y").to_numpy()
        identified_terms = []
        for term in sites_df:
            identified_terms += [term] * int(
                np.linalg.matrix_rank(sites_df[[*identified_terms, term]])
                > len(identified_terms)
            )
        x = sites_df[identified_terms].to_numpy()
        n = len(sites_df)
        x_pinv = np.linalg.pinv(x)
        std_errors = np.sqrt(
            x_pinv**2 @ (y - x @ x_pinv @ y) ** 2 * n / (n - len(identified_terms))
        )
        beta = dict(zip(identified_terms, x_pinv @ y))
        se = dict(zip(identified_terms, std_errors))
        return [
            dict(term=term, estimate=beta.get(term), std_error=se.get(term), n_obs=n)
            for term in sites_df
        ]

    def run_placebo(self):
        df = self._main.rows
        ban_columns = ["elective_ban", "surgical2"]
        calendar_df = self._frame("policy_calendar").set_index(["state_fips", "date"])[
            ban_columns
        ]
        states = sorted(set(df.state_fips))
        placebo_results = []
        for shift in range(len(states)):
            donor_states = df.state_fips.map(
                lambda state: states[(states.index(state) + shift) % len(states)]
            )
            shifted_df = (
                df.drop(columns=ban_columns)
                .assign(donor=donor_states)
                .join(calendar_df, ["donor", "date"])
            )
            result = fit(shifted_df, "visitors", MAIN_TERMS)
            beta = snap_to_zero(result.estimates[ban_columns[0]], 1e-6)
            se = snap_to_zero(result.error(ban_columns[0]), 1e-6)
            placebo_results.append(
                (
                    shift,
                    beta,
                    se,
                    beta / se if se else None,
                    int(shifted_df.elective_ban.sum()),
                )
            )
        abs_z_scores = np.abs([z for *_, z, _ in placebo_results if z is not None])
        for shift, beta, se, z, n_treated in placebo_results:
            p = None if z is None else (abs_z_scores >= 0.999999 * abs(z)).mean()
            yield dict(
                shift=shift,
                estimate=beta,
                std_error=se,
                z=z,
                p_value=p,
                treated_rows=n_treated,
            )

    def wald_tests(self):
        terms = ["year20", "unemployment_rate"]
        for key, result in self._grid:
            beta = np.array([result.estimates[term] for term in terms])
            statistic = (
                beta @ np.linalg.pinv(result.covariance.loc[terms, terms]) @ beta
            )
            yield dict(key, statistic=statistic, df=2, p_value=math.exp(-statistic / 2))

    def daily_results_table(self):
        labels = {
            "year20": "2020",
            "elective_ban": "Elective ban",
            "surgical2": "Surgical ban",
            "holiday": "Holiday",
            NEW: "New cases",
            HOME: "Stay at home",
            CUM: "Cumulative cases",
            "unemployment_rate": "Unemployment rate",
        }

        def format_number(value, digits, fractional=False):
            return np.format_float_positional(
                value, digits, fractional=fractional, trim="-"
            )

        cells = {}
        for (_, result), statistics, wald in list(
            zip(self._grid, self.fit_statistics(), self.wald_tests())
        )[5:]:
            column = {}
            for term, label in labels.items():
                beta = result.estimates.get(term)
                stars = beta and "*" * sum(
                    abs(beta / result.error(term)) > z
                    for z in (1.644854, 1.959964, 2.575829)
                )
                column[label, "effect"] = (
                    beta and format_number(math.exp(beta) - 1, 3) + stars
                )
                column[label, "error"] = (
                    beta
                    and f"({format_number(math.exp(beta) * result.error(term), 3)})"
                )
            column["N", "statistic"] = f"{statistics['n_obs']:,}"
            column["Squared correlation", "statistic"] = format_number(
                statistics["squared_correlation"], 3, True
            )
            column["Sites", "statistic"] = f"{statistics['sites']:,}"
            column["Wald p", "statistic"] = format_number(wald["p_value"], 5, True)
            cells[f"model_{len(cells) + 1}"] = column
        for row_no, (label, kind) in enumerate(cells["model_1"], start=1):
            yield dict(
                row_no=row_no,
                label=label,
                kind=kind,
                **{name: cells[name][label, kind] for name in cells},
            )

    def poisson_by_site_type(self):
        strata = {
            "all": "core == 1",
            "surgical": "surgical_site == 1",
            "other": "surgical_site == 0",
        }
        for stratum, y, coding in product(
            strata, [*VISIT_OUTCOMES, "in_state", "out_state"], SURGICAL_BAN_CODINGS
        ):
            result = fit(
                self._sites.query(strata[stratum]), y, [*BASE_TERMS, coding, NEW, HOME]
            )
            yield from term_rows(result, stratum=stratum, outcome=y, coding=coding)

    def poisson_state_outcomes(self):
        for y, coding in product(
            [*VISIT_OUTCOMES, *DWELL_OUTCOMES, *FLOW_OUTCOMES], SURGICAL_BAN_CODINGS
        ):
            result = fit(
                self._states, y, [*BASE_TERMS, coding, NEW, HOME], unit="state_fips"
            )
            yield from term_rows(result, outcome=y, coding=coding)

    def poisson_never_imputed(self):
        for y in VISIT_OUTCOMES:
            yield from term_rows(
                fit(self._sites.query("max_interpolated == 0"), y, REORDERED_TERMS),
                outcome=y,
            )

    def poisson_by_state_strata(self):
        strata = {
            "may_refuse": "may_refuse == 1",
            "no_refusal": "may_refuse == 0",
            "hostile": "stance == 'Hostile'",
            "supportive": "stance == 'Supportive'",
        }
        for stratum, y in product(strata, VISIT_OUTCOMES):
            yield from term_rows(
                fit(self._sites.query(strata[stratum]), y, REORDERED_TERMS),
                stratum=stratum,
                outcome=y,
            )

    def poisson_mobility_control(self):
        df = self._sites.assign(log_total_visits=logged(self._sites.total_visits))
        for y in VISIT_OUTCOMES:
            yield from term_rows(
                fit(df, y, [*REORDERED_TERMS, "log_total_visits"]), outcome=y
            )

    @cached_property
    def _overdispersed(self):
        return {
            y: fit(self._sites, y, REORDERED_TERMS, "negbin") for y in VISIT_OUTCOMES
        }

    def negbin_dispersion(self):
        for y, result in self._overdispersed.items():
            yield dict(
                outcome=y,
                theta=result.theta,
                theta_error=result.theta_error,
                n_obs=len(result.rows),
            )

    def origin_flow_model(self):
        df = self._frame("origin_sample").query(
            "eweek <= 22 and number_devices_residing > 0"
        )
        df = df.assign(
            pair=df.home_county_fips + df.placekey,
            offset=np.log(df.number_devices_residing),
        )
        result = fit(df, "visitor_count", MAIN_TERMS, unit="pair")
        return [
            dict(row, pairs=result.rows.pair.nunique()) for row in term_rows(result)
        ]

    def negbin_outcomes(self):
        for y, result in self._overdispersed.items():
            yield from (
                dict(row, theta=result.theta) for row in term_rows(result, outcome=y)
            )

    def probit_any_visit(self):
        return term_rows(fit(self._sites, "visitors", MAIN_TERMS, "probit"))

    def two_part_models(self):
        for y in VISIT_OUTCOMES[:3]:
            yield from term_rows(
                fit(self._sites, y, MAIN_TERMS, "probit"), outcome=y, part="any"
            )
            yield from term_rows(
                fit(self._sites.query(f"{y} > 0"), y, MAIN_TERMS),
                outcome=y,
                part="positive",
            )

    def event_study(self):
        df = self._sites.assign(y=self._sites.visitors).query("y >= 0")
        day = df.relative_time_elective
        df = df[day.between(-49, -1) | (day.between(0, 49) & (df.elective_ban == 1))]
        event_times = {
            "elective": df.relative_time_elective,
            "stay_home": df.relative_time_stayhome,
        }
        df = df.assign(
            **{name: days.where(days != -1) for name, days in event_times.items()}
        )
        df = drop_separated_groups(
            df,
            [["placekey"], ["cf_date"], ["eyear", "elective"], ["eyear", "stay_home"]],
            "poisson",
        )
        dummies = {}
        for name, (suffix, years) in product(
            event_times, (("_2020", [2020]), ("", [2019, 2020]))
        ):
            days = df[name].where(df.eyear.isin(years))
            dummies |= {
                f"{name}{suffix} {day:.0f}": days == day
                for day in sorted(days.dropna().unique())
            }
        df = pd.concat([df, pd.DataFrame(dummies)], axis=1)
        result = fit_dense(
            df, list(dummies), [["placekey"], ["cf_date"]], "state_fips", "poisson"
        )
        for term, beta in result.estimates.items():
            (block, day), se = term.split(), snap_to_zero(result.error(term), 1e-6)
            ci_low, ci_high = (
                (None, None)
                if se is None
                else (beta - 1.959964 * se, beta + 1.959964 * se)
            )
            yield dict(
                block=block,
                relative_day=int(day),
                estimate=beta,
                std_error=se,
                ci_low=ci_low,
                ci_high=ci_high,
                n_obs=len(df),
            )

    def loglinear_site_fits(self):
        for y, log_sample in self._site_logs.items():
            yield from term_rows(fit(*log_sample, MAIN_TERMS, "ols"), outcome=y)

    def loglinear_state_fits(self):
        for y, log_sample in self._state_logs.items():
            yield from term_rows(
                fit(*log_sample, MAIN_TERMS, "ols", "state_fips"), outcome=y
            )

    def site_cohort_effects(self):
        return _cell_rows(self._site_cohorts)

    def state_cohort_effects(self):
        return _cell_rows(self._state_cohorts)

    def site_average_effects(self):
        return _average_effect_rows(self._site_cohorts)

    def state_average_effects(self):
        return _average_effect_rows(self._state_cohorts)

    def relative_period_effects(self):
        for level, fits in (
            ("site", self._site_cohorts),
            ("state", self._state_cohorts),
        ):
            for y, (cells, result) in fits.items():
                for period in {period for _, period in cells.values()}:
                    period_terms = [
                        term
                        for term in cells
                        if cells[term][1] == period
                        and result.estimates[term] is not None
                    ]
                    beta, se = _weighted_mean(result, period_terms)
                    values = dict(
                        estimate=snap_to_zero(beta, 1e-9),
                        std_error=snap_to_zero(se, 1e-6),
                    )
                    counts = dict(
                        cohorts=len(period_terms),
                        cell_rows=int(result.rows[period_terms].to_numpy().sum()),
                    )
                    yield dict(
                        level=level, outcome=y, period=period, **values, **counts
                    )


def _fit_cohort_model(df, y, unit, period_column, reference_periods):
    df = select_estimation_sample(df, y, COHORT_CONTROLS, "ols", unit)
    cohort_df = df[
        df.elective_start.notna() & ~df[period_column].isin(reference_periods)
    ]
    levels = sorted(set(zip(cohort_df.elective_start, cohort_df[period_column])))
    cells = {f"{cohort} {period}": (cohort, period) for cohort, period in levels}
    labels = df.elective_start.astype(str) + " " + df[period_column].astype(str)
    df = pd.concat([df, pd.get_dummies(labels)[list(cells)]], axis=1)
    return cells, fit_dense(
        df,
        [*cells, *COHORT_CONTROLS],
        [[unit], TIME_EFFECT_COLUMNS],
        "state_fips",
        "ols",
    )


def _cell_rows(fits):
    for y, (cells, result) in fits.items():
        for term, (cohort, period) in cells.items():
            beta = snap_to_zero(result.estimates[term], 1e-9)
            se = snap_to_zero(result.error(term), 1e-9)
            yield dict(
                outcome=y,
                cohort=cohort,
                period=period,
                estimate=beta,
                std_error=se,
                cell_rows=result.rows[term].sum(),
            )


def _average_effect_rows(fits):
    for y, (cells, result) in fits.items():
        yield from term_rows(result, COHORT_CONTROLS, outcome=y)
        treated_terms = [
            term
            for term, (_, period) in cells.items()
            if period >= 0 and result.estimates[term] is not None
        ]
        beta, se = _weighted_mean(result, treated_terms)
        yield dict(
            outcome=y, term="att", estimate=beta, std_error=se, n_obs=len(result.rows)
        )


def _weighted_mean(result, terms):
    if not terms:
        return None, None
    weighted_counts = result.rows[terms].mul(result.rows.get("w", 1.0), axis=0).sum()
    weights = weighted_counts / weighted_counts.sum()
    beta = weights @ np.array([result.estimates[term] for term in terms])
    return beta, math.sqrt(
        max(weights @ result.covariance.loc[terms, terms] @ weights, 0)
    )
