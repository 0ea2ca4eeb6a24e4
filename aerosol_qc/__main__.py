from aerosol_qc.cli import main

main()
