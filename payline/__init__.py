"""payline: commission payouts, reconciliation, data-quality audits and anomaly
detection as Spark DataFrame jobs.

Raw inputs are an employee master, monthly sales submissions and monthly
targets. The jobs clean the submissions, pay a tiered commission, reconcile it
against an expected rate, audit the inputs and flag outliers and spikes.
"""

__version__ = "0.1.0"
