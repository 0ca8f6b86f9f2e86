"""Business rules held as data: labels, aliases, exclusions and multiple definitions.

These values must match the statement pages and item master exactly, so they
are written out in full, in the order the statements present them.
"""

# Statement names and the corner label that heads each statement's table.
CORNER_LABELS = {
    "income": "손익계산서",
    "balancesheet": "재무상태표",
    "investment": "투자지표",
}

# Item-master type of each statement whose rows are selected through the master.
STATEMENT_ITEM_TYPES = {
    "income": "손익계산서",
    "balancesheet": "재무상태표",
}
INDICATOR_ITEM_TYPE = "투자지표"

# Expected pages per company: every statement x basis x term, except TTM balance sheets.
STATEMENTS = ["income", "balancesheet", "investment"]
BASES = [1, 31]            # 1 separate, 31 consolidated
TERMS = ["q", "y", "ttm"]  # quarterly, annual, trailing twelve months
UNFETCHED_PAGES = [("balancesheet", "ttm")]

# Labels whose presence decides a page's layout: financial-sector pages lack them.
REVENUE_LABEL = "매출액(수익)"
TOTAL_ASSETS_LABEL = "자산총계"

# Raw income labels renamed to the master's standard names.
INCOME_ALIASES = {
    "매출액(수익)": "매출액",
    "*(지배주주지분)연결당기순이익": "당기순이익",
}
# Balance labels of financial-sector pages renamed to the totals.
FINANCIAL_BALANCE_ALIASES = {
    "자산": "자산총계",
    "자본": "자본총계",
    "부채": "부채총계",
}

# Income items that separate statements do not report.
SEPARATE_EXCLUDED_ITEMS = ["지배지분 순이익", "비지배지분 순이익"]
# Income items that do not apply to financial-sector companies.
FINANCIAL_EXCLUDED_ITEMS = [
    "매출액", "매출원가", "매출총이익", "판매비와관리비", "EBITDA", "지배지분 순이익", "비지배지분 순이익",
]

# Marker the pages show for a revenue period that is not valid.
INVALID_REVENUE_MARKER = "N/AN/A"
MISSING_MARKERS = ["N/A", ""]

# Margin ratios: name -> numerator item, each divided by revenue (매출액) times 100.
REVENUE_ITEM = "매출액"
MARGIN_RATIOS = {
    "GPM": "매출총이익",
    "OPM": "영업이익",
    "NPM": "당기순이익",
    "매출원가율(%)": "매출원가",
}

# The eleven investment indicators kept, raw label -> standard item name.
INDICATOR_NAMES = {
    "주당순이익 EPS(원)": "EPS",
    "주당순자산 BPS(원)": "BPS",
    "주당배당금 DPS(원)": "DPS",
    "주당매출액 SPS(원)": "SPS",
    "주당현금흐름 CPS(원)": "CFPS",
    "자기자본이익률 ROE(%)": "ROE",
    "총자산이익률 ROA(%)": "ROA",
    "투하자본이익률ROIC(%)": "ROIC",
    "부채비율(%)": "부채비율(%)",
    "유동비율(%)": "유동비율(%)",
    "배당수익률(%)": "배당수익률(%)",
}

# Facts before this period come from the stored history, later ones from the rebuild.
SPLICE_CUTOFF = 201312

# Valuation multiples: output code, input item code, input term, numerator, formula kind.
#   "cap"   multiple = cap / val     (cap: market cap in 100 million won, truncated)
#   "close" multiple = close / val
#   "yield" multiple = val / close * 100
MULTIPLE_SPECS = [
    (900001, 121000, "ttm", "cap"),    # PSR, revenue
    (900002, 121200, "ttm", "cap"),    # PGR, gross profit
    (900003, 121500, "ttm", "cap"),    # POR, operating profit
    (900004, 122700, "ttm", "cap"),    # PER, net income
    (900005, 115000, "ttm", "cap"),    # PBR, total equity
    (900006, 315000, "ttm", "close"),  # PCR, cash flow per share
    (900007, 123000, "ttm", "cap"),    # market cap / EBITDA (no net debt)
    (900008, 423400, "y", "yield"),    # dividend yield %, dividend per share
]
INPUT_ITEMS = [spec[1] for spec in MULTIPLE_SPECS]
TTM_INPUT_ITEMS = [spec[1] for spec in MULTIPLE_SPECS if spec[2] == "ttm"]
ANNUAL_INPUT_ITEMS = [spec[1] for spec in MULTIPLE_SPECS if spec[2] == "y"]
REVENUE_ITEM_CD = 121000
PSR_CD = 900001

MARKET_CAP_UNIT = 100_000_000   # won per unit of `cap`
PRICE_START = "2000-01-01"      # first date of the multiples table

# Band settings: five years of 255 trading days, at least one year, outliers above 3x median.
BAND_WINDOW = 1275
BAND_MIN_PERIODS = 255
OUTLIER_FACTOR = 3.0
BAND_QUANTILES = [0.25, 0.5, 0.75]

# Growth: a zero base is replaced by this tiny number; infinite growth is stored as +-9999.
GROWTH_ZERO_BASE = 0.00001
GROWTH_INF = 9999.0
